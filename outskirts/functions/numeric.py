"""Arithmetic column expressions for coordinates."""

import operator
import sys
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null.

    Spark orders NaN above every number, so a range check suffices and allows predicate pushdown.
    """
    return value.between(-sys.float_info.max, sys.float_info.max)


def all_finite(cols: Sequence[str]) -> Column:
    """Return true where all the given columns are finite."""
    return reduce(operator.and_, (is_finite(F.col(name)) for name in cols))


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the expressions."""
    return reduce(operator.add, terms)


def squared_norm(components: Iterable[Column]) -> Column:
    """Return the squared Euclidean norm of a vector."""
    return total(component * component for component in components)


def length(*components: Column) -> Column:
    """Return the Euclidean norm of a vector."""
    return F.sqrt(squared_norm(components))


def standardize(value: Column, mean: Column, stddev: Column) -> Column:
    """Return ``(value - mean) / stddev``, or null if ``stddev`` is zero or null.

    The operands are halved so that the subtraction cannot overflow.
    """
    return F.try_divide(value * 0.5 - mean * 0.5, stddev) * 2.0


def min_max_scale(value: Column, low: Column, high: Column) -> Column:
    """Return ``(value - low) / (high - low)``, or 0 if the bounds are equal or null.

    Halving every term leaves the quotient unchanged and prevents overflow on very wide ranges.
    """
    half_low = low * 0.5
    half_range = high * 0.5 - half_low
    return F.when(half_range > 0, (value * 0.5 - half_low) / half_range).otherwise(0.0)


def inverse_min_max_scale(value: Column, low: Column, high: Column) -> Column:
    """Return ``value * (high - low) + low``, the inverse of :func:`min_max_scale`."""
    half_low = low * 0.5
    return (value * (high * 0.5 - half_low) + half_low) * 2.0
