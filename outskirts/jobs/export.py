"""Export a cleaned dataset that accounts for every input row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.operators.cleaning import is_valid_point, filter_valid_points
from outskirts.operators.scaling import with_scaled
from outskirts.operators.zscore import flag_by_shape
from outskirts.sources.versions import VersionStore, write_table


def export_inliers(df: DataFrame, keys: Sequence[str], folder: str) -> DataFrame:
    """Sort the rows, unchanged, into ``destination=inliers``, ``outliers`` and ``incomplete``.

    The three folders are one version of ``folder``, so a rerun replaces them all in one step.
    Gives the written rows with their ``destination``.
    """
    valid_df = filter_valid_points(df, keys)
    flagged = flag_by_shape(with_scaled(valid_df), keys)
    classified_df = flagged.select(
        *df.columns, F.expr("if(is_outlier, 'outliers', 'inliers')")
    )
    incomplete_df = df.filter(~is_valid_point(keys).eqNullSafe(True))
    output_df = incomplete_df.withColumn("destination", F.lit("incomplete")).union(
        classified_df
    )
    with VersionStore(df.sparkSession, folder).attempt() as path:
        return write_table(output_df, path, partition_by=["destination"])
