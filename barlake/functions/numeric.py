"""Column expressions for rounding, relative changes and statistics that handle degenerate input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    covar_pop,
    rint,
    stddev_pop,
    try_divide,
    when,
)


def column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def round_half_up(value: Column | str, decimals: int = 2) -> Column:
    """Round to 8 and then to `decimals` places, with ties rounded away from zero.

    The first step removes floating-point error, so that the mean of 10.01 and 10.02 rounds to 10.02. Decimal
    rounding is slow and only matters near a tie, so other values take a fast path using double arithmetic.
    """
    scale = 10.0**decimals
    scaled = column(value) * scale
    nearest = rint(scaled)
    use_fast_path = (F.abs(scaled - nearest) < 0.499) & (F.abs(scaled) < 1e11)
    without_negative_zero = nearest / scale + 0.0
    return when(use_fast_path, without_negative_zero).otherwise(
        F.round(F.round(value, 8), decimals)
    )


def round_half_up_sql(value: str, decimals: int = 2) -> str:
    """Return the SQL equivalent of `round_half_up` for use in views."""
    scaled = f"({value}) * 1e{decimals}"
    use_fast_path = f"abs({scaled} - rint({scaled})) < 0.499D AND abs({scaled}) < 1e11"
    return f"if({use_fast_path}, rint({scaled}) / 1e{decimals} + 0D, round(round({value}, 8), {decimals}))"


def change(value: Column | str, base: Column | str) -> Column:
    """Return the relative change from a positive `base` to `value`, as a fraction."""
    return (column(value) - column(base)) / column(base)


def pct_change(value: Column | str, base: Column | str) -> Column:
    """Return the percentage change from a positive `base` to `value`."""
    return change(value, base) * 100


def integer_mean(total: Column | str, count: Column | str) -> Column:
    """Return `total / count` for positive integers with exact half-up rounding, or null if `count` is 0."""
    total, count = column(total), column(count)
    carry = (total % count * 2 >= count).cast("bigint")
    return when(count > 0, call_function("div", total, count) + carry)


def integer_mean_sql(total: str, count: str) -> str:
    """Return the SQL equivalent of `integer_mean`."""
    return f"if({count} > 0, {total} DIV {count} + bigint({total} % {count} * 2 >= {count}), NULL)"


def clip(value: Column | str, limit: float) -> Column:
    """Clip `value` to the range `[-limit, limit]`, preserving nulls."""
    value = column(value)
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def is_non_constant(value: Column | str) -> Column:
    """Check whether the values in a group differ. Unlike a variance check, this has no floating-point error."""
    return F.min(value) < F.max(value)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Compute a group's Pearson correlation of complete pairs, or null if a side is constant and `corr` would raise."""
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(is_non_constant(x) & is_non_constant(y), clip(correlation, 1.0))
