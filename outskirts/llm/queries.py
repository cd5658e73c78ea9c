"""Queries that run each text operator over full tables and return one row per document or page.

The data directory holds the Parquet tables ``documents`` (``doc_id``, ``text``, ``lang``),
``labels`` (``doc_id``, ``quality``, ``toxic``), ``benchmark`` (``item_id``, ``text``) and ``pages``
(``page_id``, ``url``, ``html``). Long values are returned as SHA-256 digests for comparing runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.llm.bpe import BpeCodec, with_round_trip
from outskirts.llm.decontamination import OverlapSettings, find_contamination
from outskirts.llm.documents import distinct_labels
from outskirts.llm.importance import fit_log_ratios, resample
from outskirts.llm.jaccard_join import link_similar
from outskirts.llm.language_id import fit_languages, with_language
from outskirts.llm.quality_rules import (
    fit_quality,
    with_rule_statistics,
    with_quality_predictions,
)
from outskirts.llm.secret_scan import RULES, with_secrets
from outskirts.llm.shingle_sets import Similarity
from outskirts.llm.toxicity import fit_toxicity, with_toxicity
from outskirts.llm.url_filter import Rule, classify_urls, with_url_parts
from outskirts.llm.warc import read_index, read_records, write_archive
from outskirts.plans.scratch import new_scratch_path, store
from outskirts.plans.skew import join_lookup

TOKENIZER_FILE = "word_bpe_49k.json"
URL_RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_word_codec(tokenizer_dir: str | None = None) -> BpeCodec:
    """Load the tokenizer with end-of-word markers from ``tokenizer_dir`` or ``$TOKENIZER_DIR``."""
    return BpeCodec(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and report the matching items."""
    docs, items = (
        read_text_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return find_contamination(docs, items, OverlapSettings(window=10)).select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with 20% of the documents held out from training."""
    docs = read_text_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(0, 5)
    )
    predictions = with_language(docs, fit_languages(docs.filter("NOT held_out")))
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "family")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's plaintext secrets, and all secret spans.

    Spans include encoded secrets and cover the full match, including an assignment's keyword.
    """

    def format_spans(col_name: str) -> Column:
        entries = F.transform(
            col_name, lambda s: F.concat_ws(":", s.kind, s.start, s.end)
        )
        return F.array_join(entries, ",")

    docs = read_text_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = with_secrets(docs, whole_matches=True)
    plaintext_secrets = F.expr("filter(secrets, s -> size(s.wrappings) = 0)")
    return scanned.withColumn("plain", plaintext_secrets).select(
        "doc_id",
        *(
            _array_size(f"filter(plain, s -> s.kind = '{kind}')").alias(f"n_{kind}")
            for kind in RULES
        ),
        F.sha2(format_spans("plain"), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking those with Jaccard similarity >= 85% on four-word shingles."""
    docs = read_text_table(spark, data_dir, "documents")
    clustered = link_similar(docs, Similarity(words=4, percent=85))
    return clustered.select("doc_id", "n_shingles", "component_id", "n_links")


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance-resample the documents, using those labelled good as the target distribution.

    The sampling fraction is the fraction of good labels, with 20% of the labels held out. Without
    labels, all documents are selected.
    """
    docs, labels = (
        read_text_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    labels = distinct_labels(
        labels.filter(~_in_fold(0, 5)), (F.col("quality") == 1).cast("int")
    )
    good_ids = labels.filter("label = 1").select("doc_id")
    log_ratios = fit_log_ratios(
        join_lookup(docs, good_ids, ["doc_id"], "left_semi"), docs
    )
    fraction = labels.agg(F.expr("coalesce(avg(label), 1D)")).first()[0]
    sampled = resample(docs, log_ratios, fraction).withColumn(
        "held_out", _in_fold(0, 5)
    )
    return sampled.select(
        "doc_id", "held_out", "n_grams", "log_weight", "gumbel_key", "selected"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, with 25% of labels held out from training."""
    docs, labels = (
        read_text_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(2, 4)
    scored = with_toxicity(
        docs, fit_toxicity(docs, labels.filter(~held_out)), threshold=0.3
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and isolation forest."""
    docs, labels = (
        read_text_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    statistics = store(
        with_rule_statistics(docs.select("doc_id", "text")).drop("text")
    ).frame
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    predictions = with_quality_predictions(statistics, fit_quality(statistics, labels))
    return predictions.select("doc_id", *count_cols, "base_failed", "kept", "anomaly")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through WARC, returning each resolved payload's size and digest."""
    warc_dir = new_scratch_path(spark)
    write_archive(
        read_text_table(spark, data_dir, "pages"), warc_dir, min_revisit_bytes=1000
    )
    records = read_records(warc_dir, read_index(spark, warc_dir)).selectExpr(
        "page_id",
        "record_type",
        "coalesce(refers_to, record_id) AS response_id",
        "bigint(length(payload)) AS size",
        "sha1(payload) AS digest",
    )
    records = store(records).frame
    responses = records.filter("record_type = 'response'").selectExpr(
        "response_id",
        "page_id AS refers_to",
        "size AS payload_bytes",
        "digest AS payload_digest",
    )
    revisits = records.filter("record_type = 'revisit'")
    referenced = (
        revisits.groupBy("response_id")
        .count()
        .join(responses.distinct(), "response_id")
    )
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    revisit_rows = join_lookup(
        revisits, referenced, ["response_id"], "left", size_col="count"
    )
    response_rows = responses.withColumnRenamed("refers_to", "page_id").withColumns(
        {"record_type": F.lit("response"), "refers_to": F.lit(None).cast("long")}
    )
    return response_rows.select(*columns).union(revisit_rows.select(*columns))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both outputs."""
    docs = read_text_table(spark, data_dir, "documents")
    codec = load_word_codec()
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return with_round_trip(docs, codec).select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by :data:`URL_RULES`, falling back to its path template's labels.

    A page whose last path segment is the ID of a labelled document inherits that label: it is bad
    if the document is toxic or low quality.
    """
    pages, labels = (
        read_text_table(spark, data_dir, name) for name in ("pages", "labels")
    )
    labels = labels.groupBy("doc_id").agg(
        F.expr("max(greatest(quality = 0, toxic = 1)) AS bad")
    )
    doc_id = F.regexp_extract("path", r"/([0-9]++)(?:\.\w++|/)?\z", 1).try_cast("long")
    pages = with_url_parts(pages.select("page_id", "url")).withColumn("doc_id", doc_id)
    labelled = join_lookup(
        pages.filter("doc_id IS NOT NULL"), labels, ["doc_id"], "left"
    )
    null_key_pages = pages.filter("doc_id IS NULL")
    return classify_urls(
        labelled.unionByName(null_key_pages, allowMissingColumns=True), URL_RULES
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership. A null ``doc_id`` gives null, which excludes the row from training."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def _array_size(array_expr: str) -> Column:
    return F.size(F.expr(array_expr)).cast("long")
