"""Number validation for prices."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A decimal number in text: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent, with white space allowed around it.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def is_finite(c: Column) -> Column:
    """True for a non-null double that is neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def finite_decimal(text: Column) -> Column:
    """The double value of decimal text, or null when the text is not a finite decimal
    number (NaN, Infinity, thousands separators and other words are all null)."""
    value = F.when(text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("double"))
    # As the element of an array the value is made once, not for each of its checks.
    return F.get(F.filter(F.array(value), is_finite), F.lit(0))


def correlation(one: str, two: str) -> Column:
    """Pearson's correlation over a group, null if either column has fewer than two distinct values.

    Spark's own ``corr`` fails on such a group in ANSI mode."""
    varied = (F.min(one) < F.max(one)) & (F.min(two) < F.max(two))
    return F.when(varied, F.try_divide(F.covar_pop(one, two), F.stddev_pop(one) * F.stddev_pop(two)))
