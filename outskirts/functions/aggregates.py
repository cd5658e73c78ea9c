"""Mean and standard deviation aggregates, stable for finite values and exact for constant groups.

Merging partial aggregates leaves a rounding error of about 1e-17. A z-score would divide by it,
so these aggregates compare the minimum and maximum to detect zero variance.

Squaring overflows for huge values and underflows for tiny ones. The standard deviation is therefore
also computed on scaled-down and scaled-up values in the same pass, and the group's magnitude
determines which result is used.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Magnitude thresholds for rescaling. The scale factors are powers of two to avoid rounding.
HUGE, TINY = 1e100, 1e-100
LARGE_UNIT, SMALL_UNIT = 2.0**600, 2.0**-600
# Dividing by this factor prevents a sum of doubles from overflowing at any row count.
SUM_UNIT = 2.0**64


def has_multiple_values(col_name: str) -> Column:
    """Return true if the group contains at least two distinct values."""
    return F.max(col_name) > F.min(col_name)


def mean(col_name: str) -> Column:
    """Return the mean, which is exact when all values are equal."""
    average = F.avg(F.col(col_name) * (1 / SUM_UNIT)) * SUM_UNIT
    return F.when(has_multiple_values(col_name), average).otherwise(F.min(col_name))


def stddev(col_name: str, *, population: bool = False) -> Column:
    """Return the standard deviation: exactly 0 for equal values, but null for a sample of one."""
    stddev_fn = "stddev_pop" if population else "stddev_samp"
    quoted_col = f"`{col_name}`"
    magnitude = f"greatest(double(max({quoted_col})), -double(min({quoted_col})))"
    return F.expr(f"""CASE
        WHEN count({quoted_col}) < {1 if population else 2} THEN NULL
        WHEN max({quoted_col}) = min({quoted_col}) THEN 0D
        WHEN {magnitude} > {HUGE} THEN {stddev_fn}({quoted_col} * {SMALL_UNIT}) * {LARGE_UNIT}
        WHEN {magnitude} < {TINY} THEN {stddev_fn}({quoted_col} * {LARGE_UNIT}) * {SMALL_UNIT}
        ELSE {stddev_fn}({quoted_col}) END""")
