"""Structured Streaming jobs (``jobs``) and the streaming query catalog (``queries``).

Jobs take streaming DataFrames, an output folder and a checkpoint folder, and
return started queries; queries replay the feed's tables through those jobs."""
