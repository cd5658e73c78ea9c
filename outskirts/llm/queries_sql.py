"""DuckDB SQL reference implementations of the text queries that need no trained model."""

from string import ascii_lowercase, ascii_uppercase

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_ALPHANUMERICS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_NON_SPACES = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+')"


def _ngrams_sql(n: int | str) -> str:
    """Build SQL for the n-grams of ``words``. A non-empty list shorter than ``n`` is one n-gram."""
    count_sql = f"greatest(len(words) - {n} + 1, least(len(words), 1))"
    return f"[array_to_string(words[i:i + {n} - 1], ' ') FOR i IN range(1, {count_sql} + 1)]"


BENCHMARK_CONTAMINATION = f"""
    WITH docs AS (SELECT doc_id, {_ALPHANUMERICS} AS words FROM documents),
    windows AS (
        SELECT item_id, least(len(words), 10) AS width, unnest({_ngrams_sql(10)}) AS run
        FROM (SELECT item_id, {_ALPHANUMERICS} AS words FROM benchmark)),
    spans AS (
        SELECT doc_id, unnest(runs) AS run, generate_subscripts(runs, 1) AS start
        FROM (SELECT doc_id, {_ngrams_sql("width")} AS runs
            FROM docs, (SELECT DISTINCT width FROM windows))),
    hits AS (
        SELECT doc_id, count(DISTINCT word) AS n_hit, list(DISTINCT item_id::VARCHAR) AS items
        FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS word
            FROM spans JOIN windows USING (run))
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
        coalesce(len(items), 0) AS n_items,
        sha256(coalesce(array_to_string(list_sort(items), ','), '')) AS items_sha256,
        items IS NOT NULL AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id)"""

SIMILAR_DOCUMENT_GROUPS = f"""
    WITH RECURSIVE sets AS (
        SELECT doc_id, list_distinct({_ngrams_sql(4)}) AS shingles
        FROM (SELECT doc_id, {_NON_SPACES} AS words FROM documents)),
    members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS (
        SELECT a.doc_id, b.doc_id AS other FROM members a JOIN members b USING (shingle)
        WHERE a.doc_id != b.doc_id GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
    reach AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION SELECT reach.doc_id, links.other FROM reach JOIN links ON links.doc_id = reach.other)
    SELECT doc_id, len(shingles) AS n_shingles,
        (SELECT min(other) FROM reach WHERE reach.doc_id = sets.doc_id) AS component_id,
        (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
    FROM sets"""

ARCHIVED_PAGES = """
    WITH payloads AS (
        SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
            if(strlen(payload) < 1000, page_id, max(page_id) OVER (PARTITION BY payload)) AS holder
        FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))
    SELECT page_id, payload_bytes, payload_digest,
        if(holder = page_id, 'response', 'revisit') AS record_type,
        nullif(holder, page_id) AS refers_to
    FROM payloads"""
