"""Column expressions for means, percentages and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fits any bigint and gives quotients enough scale to avoid double-rounding errors.
_INTEGER_DECIMAL_TYPE = "decimal(19,0)"


def rounded_mean(total: Column, count: Column) -> Column:
    """Round ``total / count`` to two decimals, half away from zero; null if ``count`` is 0.

    Uses decimal arithmetic because a double stores a mean of 2.675 as slightly less.
    """
    return F.try_divide(
        total.cast(_INTEGER_DECIMAL_TYPE), count.cast(_INTEGER_DECIMAL_TYPE)
    ).cast("decimal(12,2)")


def total(values: Column, where: Column | None = None) -> Column:
    """Sum ``values`` over the rows matching ``where``, returning 0 if there are none."""
    return F.coalesce(
        F.sum(values if where is None else F.when(where, values)), F.lit(0)
    )


def percent(part: Column, whole: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``whole``, or null if ``whole`` is 0."""
    return F.try_divide(part * 100.0, whole)


def format_count(count: Column) -> Column:
    """Format an integer with commas as thousands separators, regardless of locale."""
    return F.format_number(count, 0)


def percent_text(percentage: Column) -> Column:
    """Format a double as '42.0%', rounding its binary value half to even at one decimal."""
    return F.concat(F.format_number(percentage, 1), F.lit("%"))


def format_percent(part: Column, whole: Column) -> Column:
    """Format the exact ratio of two counts as '42.0%', rounding half to even."""
    percentage = F.try_divide(
        part.cast(_INTEGER_DECIMAL_TYPE) * 100, whole.cast(_INTEGER_DECIMAL_TYPE)
    )
    return F.concat(F.bround(percentage, 1).cast("string"), F.lit("%"))


def round_significant(value: Column, digits: int) -> Column:
    """Round a double to ``digits`` significant digits, e.g. to remove summation-order noise."""
    return F.format_string(f"%.{digits - 1}e", value).cast("double")


def is_finite(value: Column) -> Column:
    """Check that a double is neither NaN nor infinite. Spark sorts NaN above infinity."""
    return F.abs(value) < float("inf")
