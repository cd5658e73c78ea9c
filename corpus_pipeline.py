"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and
``benchmark`` tables. All stages except the last preserve the input columns, including extra ones.
The first stage drops null and blank texts, and the second drops duplicate rows. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.llm.bpe import with_token_ids
from outskirts.llm.decontamination import drop_contaminated
from outskirts.llm.documents import unique_column_name
from outskirts.llm.jaccard_join import drop_near_duplicates
from outskirts.llm.quality_rules import drop_low_quality
from outskirts.llm.queries import read_text_table, load_word_codec
from outskirts.llm.secret_scan import redact_secrets
from outskirts.llm.shingle_sets import Similarity
from outskirts.plans.scratch import store_with_cleanup


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank texts and those rejected by the quality rules or isolation forest."""
    return drop_low_quality(docs, read_text_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each group of exact or near duplicates."""
    return drop_near_duplicates(docs, Similarity(words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or a whole shorter item."""
    return drop_contaminated(docs, read_text_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask plain and encoded secrets, keeping all rows and updating ``n_chars`` on changed ones."""
    original_text_col = unique_column_name(docs)
    redacted = redact_secrets(docs.withColumn(original_text_col, F.col("text")))
    is_changed = F.col("text") != F.col(original_text_col)
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
    return redacted.withColumn("n_chars", n_chars).drop(original_text_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` (0 for null text) for each row."""
    encoded = with_token_ids(docs, load_word_codec())
    return encoded.selectExpr(
        "doc_id", "token_ids", "bigint(size(token_ids)) AS n_tokens"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each intermediate result is materialized as Parquet and cleaned up once the next stage finishes.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if n_stages == 0:
            return read_text_table(spark, sf_dir, "documents")
        _, stage = STAGES[n_stages - 1]
        return store_with_cleanup(
            spark, lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        ).frame

    return run_stages(len(STAGES))
