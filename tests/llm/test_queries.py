"""Tests for the text queries and corpus pipeline on generated, edge-case and empty tables."""

import hashlib
import os
import random
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from outskirts.llm import queries, queries_sql
from outskirts.plans.scratch import store
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)

TABLES = ("documents", "labels", "benchmark", "pages")
PAGE_QUERIES = (queries.archived_pages, queries.url_verdicts)
DOCUMENT_QUERIES = (
    queries.similar_document_groups,
    queries.benchmark_contamination,
    queries.predicted_languages,
    queries.secret_spans,
    queries.importance_sample,
    queries.toxicity_scores,
    queries.quality_verdicts,
    queries.token_round_trip,
)


def run_all_queries(spark, data_dir):
    """Return all results keyed by query. Queries run concurrently because a small one leaves cores idle."""
    all_queries = (corpus_pipeline.run, *DOCUMENT_QUERIES, *PAGE_QUERIES)
    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(
                all_queries,
                pool.map(lambda q: q(spark, data_dir).toArrow(), all_queries),
            )
        )


def write_tables(folder, tables):
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(sample_dir):
    return {name: pq.read_table(f"{sample_dir}/{name}.parquet") for name in TABLES}


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    return run_all_queries(spark, sample_dir)


@pytest.fixture(scope="module")
def with_inputs(tables, results):
    """Return a function that joins a query's result to the input documents and labels on ``doc_id``."""
    inputs = tables["documents"].join(tables["labels"], "doc_id")
    return lambda query: inputs.join(results[query], "doc_id").to_pandas()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.similar_document_groups,
        queries.archived_pages,
    ],
)
def test_query_matches_reference_sql(tables, results, query):
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        expected = connection.sql(
            getattr(queries_sql, query.__name__.upper())
        ).to_arrow_table()
    assert_same_rows(results[query], expected)


def test_language_predictions_are_accurate_on_held_out_documents(with_inputs):
    df = with_inputs(queries.predicted_languages)
    assert df.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in df.doc_id
    ]
    assert (df.lang == df.lang_pred)[df.held_out].mean() >= 0.98


def test_held_out_toxic_documents_rank_above_non_toxic_documents(with_inputs):
    df = with_inputs(queries.toxicity_scores)
    assert df.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in df.doc_id
    ]
    assert (df.predicted == (df.score >= 0.3)).all()
    toxic_scores, non_toxic_scores = (
        df.score[df.held_out & (df.toxic == y)].values for y in (1, 0)
    )
    assert (toxic_scores[:, None] > non_toxic_scores).mean() >= 0.8


def test_importance_sample_prefers_held_out_high_quality_documents(with_inputs):
    df = with_inputs(queries.importance_sample)
    selection_rates = df[df.held_out].groupby("quality").selected.mean()
    assert selection_rates[1] > 0.9 and selection_rates[0] < 0.4


def test_rule_statistics_match_brute_force_and_predictions_match_labels(with_inputs):
    df = with_inputs(queries.quality_verdicts)
    expected = list(map(brute_force.rule_statistics, df.text))
    assert df[list(expected[0])].to_dict("records") == expected
    assert not (df.kept & df.base_failed).any()
    eval_df = df[~df.base_failed & df.quality.notna()]
    assert (eval_df.kept == eval_df.quality).mean() >= 0.99


def test_secret_spans_match_brute_force(with_inputs):
    for row in with_inputs(queries.secret_spans).itertuples():
        secrets = brute_force.plain_secrets(row.text, whole_matches=True)
        expected_spans = [":".join(map(str, s)) for s in secrets]
        kinds = [s[0] for s in secrets]
        assert row.base_sha256 == sha256(",".join(expected_spans))
        assert set(expected_spans) <= set(row.spans.split(","))
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(
            map(kinds.count, queries.RULES)
        )


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    # These are fake test credentials.
    cases = [
        ("😀 Token = 'abcdef'", "assign:2:17", ""),
        (f"api_key:{'0badc0de' * 3}", "assign:0:32,hex:8:32", ""),
        (f"AKIA{'MADEUP00' * 2}SECRET=abcdef", "access:0:26,assign:20:33", ""),
        ("passwd=abcdef token%3Dabcdef", "assign:0:13", ",assign:14:28"),
        ("token=short", "", ""),
        (None, "", ""),
    ]
    docs = pa.table(
        {"doc_id": range(len(cases)), "text": [text for text, _, _ in cases]}
    )
    spans_df = queries.secret_spans(spark, write_tables(tmp_path, {"documents": docs}))
    assert collect_sorted_by_id(
        spans_df, "n_assign", "n_access", "n_hex", "base_sha256", "spans"
    ) == [
        (
            *map(plaintext_spans.count, queries.RULES),
            sha256(plaintext_spans),
            plaintext_spans + encoded_spans,
        )
        for _, plaintext_spans, encoded_spans in cases
    ]


def test_token_digests_match_reference_tokenizer(with_inputs, library):
    for row in with_inputs(queries.token_round_trip).itertuples():
        token_ids = library.encode(row.text, add_special_tokens=False).ids
        assert (row.n_tokens, row.ids_sha256) == (
            len(token_ids),
            sha256(" ".join(map(str, token_ids))),
        )
        assert row.decoded_sha256 == sha256(
            library.decode(token_ids, skip_special_tokens=False)
        )


def test_matching_url_rules_set_verdict_and_labels_propagate_to_templates(results):
    df = results[queries.url_verdicts].to_pandas()
    expected_verdicts = {
        (host + path, verdict) for verdict, host, path in queries.URL_RULES
    }
    assert set(zip(df.rule.dropna(), df.verdict[df.rule.notna()])) == expected_verdicts
    assert (df.n_labelled > 0).mean() > 0.5


def test_pipeline_keeps_most_high_quality_documents_and_drops_all_bad_ones(
    with_inputs, results
):
    retained_ids = results[corpus_pipeline.run]["doc_id"].to_pylist()
    df = with_inputs(queries.benchmark_contamination).assign(
        kept=lambda x: x.doc_id.isin(retained_ids)
    )
    assert not df.kept[df.contaminated | (df.quality == 0)].any()
    assert df.text[df.kept].is_unique and df.kept[df.quality == 1].mean() > 0.8


def test_each_pipeline_stage_removes_only_targeted_content(
    spark, tables, tmp_path, library
):
    rng = random.Random(0)
    first, second, third, passage = (generate_text(rng, 80) for _ in range(4))
    # This is a fake test credential.
    texts = [
        first,
        f"{second} token=made-up-1",
        f"{third} {passage}",
        apply_random_edits(rng, first, 1),
    ]
    texts, ids = [*texts, first, *EDGE_CASE_TEXTS], [
        0,
        None,
        2,
        3,
        0,
        *range(4, 4 + len(EDGE_CASE_TEXTS)),
    ]
    benchmark_items = pa.table({"item_id": [1], "text": [passage]})
    data_dir = write_tables(
        tmp_path, {"labels": tables["labels"][:0], "benchmark": benchmark_items}
    )
    docs = with_conflicting_columns(
        documents(spark, texts, ids, n_chars=[len(t or "") for t in texts])
    )

    expected_ids_by_stage = [[0, 0, 2, 3, None], [0, 2, None], [0, None], [0, None]]
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for (_, stage), expected in zip(filter_stages, expected_ids_by_stage, strict=True):
        input_docs = docs
        docs = store(stage(spark, docs, data_dir)).frame
        assert (
            docs.dtypes == input_docs.dtypes
            and collect_sorted_by_id(docs, "doc_id") == expected
        )
    expected_texts = [first, f"{second} token=[REDACTED]"]
    assert collect_sorted_by_id(docs, "text", "n_chars") == [
        (text, len(text)) for text in expected_texts
    ]
    expected = [
        library.encode(text, add_special_tokens=False).ids for text in expected_texts
    ]
    assert (
        collect_sorted_by_id(tokenize(spark, docs, data_dir), "token_ids") == expected
    )


@pytest.mark.parametrize("n_rows", [0, 12], ids=["empty", "nulls and repeats"])
def test_queries_preserve_row_count(spark, tables, tmp_path, n_rows):
    def inject_duplicates_and_nulls(table):
        rows = table[:n_rows].to_pylist()
        rows_with_nulls = [
            row | {name: None} for name in table.column_names for row in rows[:3]
        ]
        return pa.Table.from_pylist(rows * 2 + rows_with_nulls, table.schema)

    edge_case_tables = {
        name: inject_duplicates_and_nulls(table) for name, table in tables.items()
    }
    results = run_all_queries(spark, write_tables(tmp_path, edge_case_tables))
    assert {len(results[query]) for query in DOCUMENT_QUERIES} == {
        len(edge_case_tables["documents"])
    }
    assert {len(results[query]) for query in PAGE_QUERIES} == {
        len(edge_case_tables["pages"])
    }
    assert len(results[corpus_pipeline.run]) <= n_rows
