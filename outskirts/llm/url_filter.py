"""URL filtering with explicit rules, falling back to a learned tree of path templates per host.

A path such as ``/tag/red-shoes/page-7`` becomes the template ``/tag/*/page-#``. Numbers and ids
are detected by regex, other variable segments by low frequency under their parent, and branches
with statistically similar labels are merged. A template is blocked if the smoothed fraction of
its labelled pages that are bad exceeds a threshold.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.plans.scratch import store, store_with_cleanup
from outskirts.plans.skew import join_lookup

URL_PATTERN = "://([^/?#]*)([^?#]*)"
# Paths never contain ``#``, so it is a safe placeholder for numbers and hexadecimal ids.
VARIABLE_PATTERN = "(?<![0-9A-Za-z])(?=[A-Fa-f]*+[0-9])[0-9A-Fa-f]{8,}+(?:-[0-9A-Fa-f]{4,}+){0,4}|[0-9]++"
WILDCARD, TAIL = "*", "**"
# Branches differ significantly if the G statistic of their labels exceeds this (p = 0.05).
G_TEST_THRESHOLD = 3.84


class Rule(NamedTuple):
    """An allow or block rule for the prefix ``path`` on ``host`` and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for learning and scoring path templates.

    Attributes:
        min_paths: Segments shared by fewer distinct paths than this become wildcards.
        min_labels: Minimum number of labelled pages a branch needs to be merged.
        max_depth: Segments beyond this depth are collapsed into one trailing wildcard.
        smoothing: Pseudocount of pages added to every template, at the global bad-page rate.
        max_purity: A template is blocked if its smoothed bad-page rate exceeds this.
    """

    min_paths: int = 5
    min_labels: int = 10
    max_depth: int = 6
    smoothing: float = 4.0
    max_purity: float = 0.6


def with_url_parts(pages: DataFrame) -> DataFrame:
    """Add or replace ``host`` (ASCII-lowercased) and ``path`` (without query or fragment).

    Both are empty if ``url`` is null or has no ``://``.
    """
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), URL_PATTERN, group)
        for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumns({"host": host, "path": path})


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Classify each row of ``page_id``, ``url`` and ``bad`` (null for unlabelled pages).

    The longest matching rule applies, with ties going to the first. If none matches, a page is
    blocked when its template has a bad label and exceeds ``max_purity``, so without labels all
    such pages are allowed. URLs without a host share one tree. Rows are not deduplicated, and
    other columns are ignored.

    Returns:
        ``page_id``, ``host``, ``path``, the matching ``rule`` if any, the ``verdict``, and the
        ``template`` with its ``n_labelled``, ``n_bad`` and smoothed ``purity``.
    """
    pages = with_url_parts(pages.select("page_id", "url", "bad"))
    pages = pages.withColumn(
        "shape", _normalize_path_segments(settings.max_depth)
    ).drop("url")
    pages = store(
        pages, depth=F.max(F.size("shape")), prior=F.avg(F.col("bad").cast("int"))
    )
    depth, prior = (pages.metrics[name] or 0 for name in ("depth", "prior"))
    templates = store_with_cleanup(
        pages.frame.sparkSession, lambda: _learn_templates(pages.frame, depth, settings)
    )

    pseudocount = settings.smoothing
    purity = F.try_divide(
        F.col("n_bad") + pseudocount * prior, F.col("n_labelled") + pseudocount
    )
    is_blocked = (F.col("n_bad") > 0) & (purity > settings.max_purity)
    joined = join_lookup(pages.frame, templates, ["host", "shape"], size_col="n_pages")
    return joined.withColumn("fitting", _longest_matching_rule(rules)).select(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        F.coalesce(
            "fitting.verdict", F.when(is_blocked, "block"), F.lit("allow")
        ).alias("verdict"),
        F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"),
        "n_labelled",
        "n_bad",
        purity.alias("purity"),
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    matches = [
        F.when(
            dotted_host.endswith(f".{host}") & F.col("path").startswith(path),
            F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            rules, key=lambda rule: -len(rule.host + rule.path)
        )
    ]
    return F.coalesce(*matches, F.lit(None).cast("struct<rule string, verdict string>"))


def _normalize_path_segments(max_depth: int) -> Column:
    """Split the path into segments, replacing numbers and ids with a placeholder."""
    segments = F.array_remove(
        F.split(F.regexp_replace("path", VARIABLE_PATTERN, "#"), "/"), ""
    )
    truncated = F.array_append(F.slice(segments, 1, max_depth), TAIL)
    return F.when(F.size(segments) > max_depth, truncated).otherwise(segments)


def _learn_templates(
    pages: DataFrame, depth: int, settings: TemplateSettings
) -> DataFrame:
    """Return ``n_pages``, the ``template`` and the template's label counts per host and shape.

    All hosts' trees are built together, level by level, so no host is confined to a single task.
    """
    leaves = pages.groupBy("host", "shape").agg(
        F.expr("shape AS template"),
        F.expr("count(1) AS n_pages"),
        F.expr("count(DISTINCT path) AS n_paths"),
        F.expr("count(bad) AS n_labelled"),
        F.expr("count_if(bad) AS n_bad"),
    )
    levels = range(1, min(depth, settings.max_depth) + 1)
    for level in levels:
        leaves = _wildcard_rare_segments(store(leaves).frame, level, settings.min_paths)
    for level in reversed(levels):
        leaves = _merge_similar_templates(
            store(leaves).frame, level, settings.min_labels
        )

    leaves = store(leaves).frame
    keys = ["host", "template"]
    shape_templates = leaves.drop("n_labelled", "n_bad")
    return join_lookup(
        shape_templates, _sum_labels(leaves, keys), keys, size_col="n_members"
    )


def _wildcard_rare_segments(leaves: DataFrame, level: int, min_paths: int) -> DataFrame:
    """Replace segments at ``level`` with a wildcard if their support is below ``min_paths``."""
    leaves = leaves.withColumn("node", F.slice("template", 1, level))
    nodes = leaves.groupBy("host", "node").agg(F.sum("n_paths").alias("support"))
    frequent_nodes = nodes.filter(F.col("support") >= min_paths)
    joined = join_lookup(
        leaves, frequent_nodes, ["host", "node"], "left", size_col="support"
    )
    template = F.when(F.col("support").isNull(), _mask_segment(level)).otherwise(
        F.col("template")
    )
    return joined.withColumn("template", template).drop("node", "support")


def _merge_similar_templates(
    leaves: DataFrame, level: int, min_labels: int
) -> DataFrame:
    """Merge templates that differ only at ``level`` and have a bad-page rate near the pooled rate."""
    keys = ["host", "template"]
    pool_keys = ["host", "merged"]
    branches = _sum_labels(leaves, keys).filter(
        F.col("n_labelled") >= max(min_labels, 1)
    )
    branches = branches.withColumn("merged", _mask_segment(level))
    pools = _sum_labels(branches, pool_keys).filter("n_members > 1")
    rate_exprs = ["n_bad / n_labelled AS share"]
    pooled = join_lookup(
        branches, pools, pool_keys, select=rate_exprs, size_col="n_members"
    )

    def build_g_term(count: str, rate: str) -> str:
        return (
            f"if({count} > 0, ({count}) * ln(({count}) / (n_labelled * ({rate}))), 0)"
        )

    g_stat = f"2 * ({build_g_term('n_bad', 'share')} + {build_g_term('n_labelled - n_bad', '1 - share')})"
    mergeable = pooled.filter(f"{g_stat} <= {G_TEST_THRESHOLD}").select(
        *keys, "merged", "n_members"
    )
    joined = join_lookup(
        leaves, mergeable, keys, "left", select=["merged"], size_col="n_members"
    )
    return joined.withColumn("template", F.coalesce("merged", "template")).drop(
        "merged"
    )


def _sum_labels(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.expr("count(1) AS n_members"),
        F.expr("sum(n_labelled) AS n_labelled"),
        F.expr("sum(n_bad) AS n_bad"),
    )


def _mask_segment(level: int) -> Column:
    return F.expr(
        f"transform(template, (part, i) -> if(i + 1 = {level}, '{WILDCARD}', part))"
    )
