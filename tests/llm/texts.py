"""Synthetic test documents and helpers for creating and collecting small DataFrames."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "?!",
    "\x00",
    "ÉTÉ été\u00a0😀 İ ΟΔΟΣ",
    "x" * 70_000,
]
# Output and intermediate column names used by the operators, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = """
    row row_key _work_0 size words label score predicted family lang_pred secrets n_words kept
    token_ids decoded host path payload original a.b
""".split()


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ba ko mi ren sto lu th ea on"
) -> str:
    """Generate synthetic words separated by random punctuation, spaces and line breaks."""
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=n_words)
    return (
        "".join(word + separator for word, separator in zip(words, separators))
        .strip()
        .capitalize()
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with random words replaced, deleted or duplicated."""
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choices(
            ["edit", "other", words[index]], k=rng.randint(0, 2)
        )
    return " ".join(words)


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence | None = None,
    **extra_columns: Sequence,
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` (sequential from 0 by default), ``text`` and any extra columns."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    table = pa.table(
        {"doc_id": ids, "text": pa.array(texts, pa.string()), **extra_columns}
    )
    return spark.createDataFrame(table)


def labels(spark: SparkSession, label_column: str, pairs: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and one integer label column."""
    schema = pa.schema({"doc_id": pa.int64(), label_column: pa.int32()})
    rows = [dict(zip(schema.names, pair)) for pair in pairs]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant column for each name in :data:`CONFLICTING_COLUMN_NAMES`."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("clash")))


def collect_sorted_by_id(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted by ``doc_id`` with nulls last."""
    table = (
        df.select("doc_id", F.struct(*columns).alias("values"))
        .toArrow()
        .sort_by("doc_id")
    )
    values = [tuple(row.values()) for row in table["values"].to_pylist()]
    return values if len(columns) > 1 else [value for (value,) in values]
