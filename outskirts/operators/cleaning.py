"""Filter out invalid rows and profile data quality."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.defaults import AXES
from outskirts.functions.numeric import all_finite


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``cols`` (default: all). Infinite values are kept."""
    return df.dropna(subset=cols and list(cols))


def is_valid_point(keys: Sequence[str] = (), cols: Sequence[str] = AXES) -> Column:
    """Check that all keys are non-null and all coordinates finite; false or null otherwise."""
    is_valid = all_finite(cols)
    for key in keys:
        is_valid &= F.col(key).isNotNull()
    return is_valid


def filter_valid_points(
    df: DataFrame, keys: Sequence[str] = (), cols: Sequence[str] = AXES
) -> DataFrame:
    """Return the rows with non-null keys and finite coordinates."""
    return df.filter(is_valid_point(keys, cols))


def unpack_features(df: DataFrame, array_col: str, cols: Sequence[str]) -> DataFrame:
    """Split an array column into ``cols``, dropping rows where the array length does not match."""
    features = {name: F.get(array_col, index) for index, name in enumerate(cols)}
    return (
        df.filter(F.size(array_col) == len(cols)).withColumns(features).drop(array_col)
    )


def pack_features(df: DataFrame, cols: Sequence[str], array_col: str) -> DataFrame:
    """Combine ``cols`` into an array column that ``array_to_vector`` can convert for MLlib."""
    return df.withColumn(array_col, F.array(*cols))


def profile_columns(df: DataFrame, cols: Sequence[str] = AXES) -> DataFrame:
    """Return one row per column with its invalid value counts and its range over valid rows."""
    is_valid = all_finite(cols)
    profiles = [
        F.struct(
            F.lit(name).alias("axis"),
            F.count_if(F.isnull(name)).alias("n_null"),
            F.count_if(F.isnan(name)).alias("n_nan"),
            F.count_if(F.abs(name) == math.inf).alias("n_infinite"),
            F.count_if(is_valid).alias("n_used"),
            F.min(F.when(is_valid, F.col(name))).alias("min_value"),
            F.max(F.when(is_valid, F.col(name))).alias("max_value"),
        )
        for name in cols
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))
