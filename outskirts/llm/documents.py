"""Helpers for document tables, which must have an integer ``doc_id`` and a ``text`` column.

Both columns may contain nulls and duplicates.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.plans.scratch import MaterializedTable, store
from outskirts.plans.skew import join_lookup


def sanitize_text(col_name: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def row_key() -> Column:
    """Build a non-null key that distinguishes texts with the same id. Sorts by id, nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("no_id"),
        F.col("doc_id").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def filter_by_row_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) rows whose :func:`row_key` is in ``keys``."""
    key_col = unique_column_name(docs)
    keyed = docs.withColumn(key_col, row_key())
    return join_lookup(keyed, keys.toDF(key_col).distinct(), [key_col], how).drop(
        key_col
    )


def unique_column_name(df: DataFrame, *reserved: str) -> str:
    """Return a temporary column name that is neither reserved nor already used in ``df``."""
    used_names = {name.lower() for name in (*df.columns, *reserved)}
    return next(
        name for suffix in count() if (name := f"_work_{suffix}") not in used_names
    )


def uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a uniform value in the open interval (0, 1), stable across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / 2.0**52


def distinct_labels(labels: DataFrame, label: Column) -> DataFrame:
    """Return the distinct (``doc_id``, ``label``) pairs in which neither value is null."""
    return labels.select("doc_id", label.alias("label")).dropna().distinct()


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> MaterializedTable:
    """Sample up to ``max_rows`` rows of ``doc_id``, ``text``, ``label`` and its ``n_labelled``.

    The sample is stratified: rare labels are included in full, and the others split the remaining
    rows about equally. Sampling runs on the ids from :func:`distinct_labels`, so the corpus is
    scanned once and not shuffled. If an id has several texts, the maximum is used.
    """
    label_counts = labels.groupBy("label").agg(F.count("*").alias("n_labelled"))
    expected_rank = uniform("doc_id") * F.col("n_labelled")
    sampled_ids = (
        join_lookup(labels, label_counts, ["label"], size_col="n_labelled")
        .filter(expected_rank <= 2 * max_rows)
        .orderBy(expected_rank, "doc_id", "label")
        .limit(max_rows)
    )
    sampled_docs = join_lookup(docs.select("doc_id", "text"), sampled_ids, ["doc_id"])
    return store(
        sampled_docs.groupBy(*sampled_ids.columns).agg(F.max("text").alias("text"))
    )
