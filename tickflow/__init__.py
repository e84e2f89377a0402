"""tickflow: moving statistics and z-scores of keyed price feeds on Spark.

Raw quotes become ticks; ticks become mean and sample standard deviation over
sliding event-time windows; ticks at window ends are scored against the window
before them; scores are routed to one destination per window. Every stage is a
DataFrame plan that runs as a batch job or a Structured Streaming query.
"""

from tickflow.model import DEFAULT_SPECS, WindowSpec

__all__ = ["DEFAULT_SPECS", "WindowSpec"]
__version__ = "0.1.0"
