"""An exact Jaccard self-join on word shingles, using signature trees.

Identical sets are deduplicated, and sets that cannot match any other are filtered out. The rest
are partitioned into bounded-size blocks, each the root of a tree whose nodes hold OR-combined token
bitmaps and size ranges. A dual-tree traversal prunes node pairs by an upper bound on their overlap:
Spark prunes the roots, and tasks prune the nodes below. Each pair of sets belongs to one pair of
roots, so a large near-duplicate cluster is spread over many tasks and each link is counted once.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.llm.batches import map_slices, with_computed_columns
from outskirts.llm.components import label_components
from outskirts.llm.documents import filter_by_row_keys
from outskirts.llm.shingle_sets import (
    Similarity,
    distinct_sets,
    find_candidates,
    compute_set_signatures,
)
from outskirts.llm.signature_tree import link_blocks, root_signatures
from outskirts.plans.scratch import MaterializedTable, store, store_with_cleanup
from outskirts.plans.skew import KeySalter, join_lookup
from outskirts.session import default_setting

BLOCK_TOKENS = 2**18
# Each set counts as at least this many tokens, which also bounds the number of sets per block.
MIN_WEIGHT = 128
# Number of blocks per shard when pairing blocks that share a token.
BLOCKS_PER_SHARD = 256
# Every step is materialized, so its shuffle files can be removed before garbage collection.
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def link_similar(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Link documents with similar shingle sets and find their connected components.

    Text is split on ASCII whitespace, with A-Z lower-cased. A text with fewer words than a shingle
    is one shingle. Null or blank text has no shingles and never matches. Duplicate rows link to
    each other and each get an output row. Other columns are ignored. Shingles are compared by
    56-bit hash and length.

    Args:
        block_tokens: Approximate number of tokens per block. Does not affect the result.

    Returns:
        ``doc_id``, ``n_shingles``, ``n_links`` (to other rows), ``component_id`` (the smallest id
        in the component, null only if all its ids are), ``row_key`` and ``leads`` (whether that
        key is the component's representative).
    """

    def compute_components() -> DataFrame:
        signatures = compute_set_signatures(docs, similarity)
        sets = distinct_sets(signatures)
        candidates = store_with_cleanup(
            spark, lambda: find_candidates(docs, sets, similarity)
        )
        blocks = _build_blocks(candidates.frame, block_tokens)
        links = store(_traverse_pairs(blocks, similarity.percent)).frame

        components = join_lookup(
            signatures, _group_sets(sets, links), ["digest"], "left", size_col="copies"
        )
        representative = F.coalesce("leader", "row_key")
        return components.select(
            "row_key.doc_id",
            F.col("size").alias("n_shingles"),
            F.zeroifnull("n_links").alias("n_links"),
            representative["doc_id"].alias("component_id"),
            "row_key",
            (representative == F.col("row_key")).alias("leads"),
        )

    spark = docs.sparkSession
    with default_setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        return store_with_cleanup(spark, compute_components).frame


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one copy of the row with the smallest id in each component, preserving all columns.

    Rows with no words match nothing and are all kept.
    """
    linked = link_similar(docs, similarity).filter("n_links > 0")
    keys = linked.groupBy("row_key", "leads").count().filter("NOT leads OR count > 1")
    duplicates = store(keys, n_leaders=F.count_if("leads"))
    unique_docs = filter_by_row_keys(
        docs, duplicates.frame.select("row_key"), "left_anti"
    )
    if not duplicates.metrics["n_leaders"]:
        return unique_docs
    representatives = filter_by_row_keys(
        docs, duplicates.frame.filter("leads").select("row_key"), "left_semi"
    )
    return unique_docs.union(representatives.dropDuplicates(["doc_id", "text"]))


def _build_blocks(candidates: DataFrame, block_tokens: int) -> MaterializedTable:
    """Group sets into blocks by pivot and size class, and compute each block's root signature."""
    keys = ["pivot", "size_class"]
    sets = candidates.withColumn("size_class", F.floor(F.log2("size")))
    shard_counts = sets.groupBy(*keys).agg(
        F.expr("count(1) AS n_sets"),
        F.expr(f"ceil(sum(greatest(size, {MIN_WEIGHT})) / {block_tokens}) AS n_shards"),
    )
    sets = join_lookup(
        sets, shard_counts.filter("n_shards > 1"), keys, "left", size_col="n_sets"
    )
    blocks = sets.groupBy(
        *keys, F.expr("pmod(xxhash64(set_id), n_shards) AS shard")
    ).agg(
        F.expr("min(set_id) AS block"),
        F.expr("count(1) AS n_members"),
        F.expr("min(size) AS smallest"),
        F.expr("max(size) AS largest"),
        F.expr("array_distinct(flatten(collect_list(prefix))) AS prefix"),
        F.expr(
            "sort_array(collect_list(struct(size, set_id, copies, tokens))) AS members"
        ),
    )
    signature_schema = "bitmap array<long>, slack long"
    return store(
        with_computed_columns(
            blocks, F.col("members"), root_signatures, signature_schema
        )
    )


def _pair_roots(blocks: MaterializedTable, percent: int) -> DataFrame:
    """Return pairs of distinct blocks that share a prefix token and could meet the threshold."""
    entries = blocks.frame.select(
        F.struct("n_members", "block").alias("root"), F.explode("prefix").alias("token")
    )
    salter = KeySalter(entries, ["token"], BLOCKS_PER_SHARD, blocks.n_rows)
    salted = salter.deal(entries, ["root"]).withColumnRenamed("root", "lesser")
    replicated = salter.copy(entries).withColumnRenamed("root", "greater")
    pairs = salted.join(replicated, ["token", "_shard"]).filter("lesser < greater")
    pairs = pairs.selectExpr("lesser.block AS a", "greater.block AS b").distinct()

    signature = F.struct("bitmap", "slack", "smallest", "largest")
    for join_key, signature_col in (("a", "p"), ("b", "q")):
        roots = blocks.frame.select(
            F.col("block").alias(join_key), signature.alias(signature_col)
        )
        pairs = pairs.join(roots, join_key)
    n_bits = "reduce(zip_with(p.bitmap, q.bitmap, (x, y) -> x & y), 0, (n, x) -> n + bit_count(x))"
    max_overlap = f"least({n_bits} + least(p.slack, q.slack), p.largest, q.largest)"
    min_union = (
        "greatest(p.smallest, overlap) + greatest(q.smallest, overlap) - overlap"
    )
    is_candidate = f"100 * overlap >= {percent} * ({min_union})"
    return (
        pairs.withColumn("overlap", F.expr(max_overlap))
        .filter(is_candidate)
        .select("a", "b")
    )


def _traverse_pairs(blocks: MaterializedTable, percent: int) -> DataFrame:
    """Run the dual-tree traversal within each block and across each candidate block pair."""
    # Join the block with fewer members first, since only that side is shuffled once per pair.
    pairs = (
        _pair_roots(blocks, percent)
        .join(blocks.frame.selectExpr("block AS a", "members AS left"), "a")
        .join(blocks.frame.selectExpr("block AS b", "members AS right"), "b")
    )
    self_pairs = blocks.frame.filter("n_members > 1").selectExpr("members AS left")
    return map_slices(
        pairs.select("left", "right").unionByName(self_pairs, allowMissingColumns=True),
        F.struct("left", "right"),
        partial(link_blocks, percent=percent),
        "set_id long, root long, n_links long",
    )


def _group_sets(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``digest``, ``copies``, ``n_links`` and ``leader`` for duplicated or linked sets."""
    edges = links.filter("set_id != root").selectExpr("set_id AS a", "root AS b")
    labels = label_components(edges).withColumnRenamed("node", "set_id")
    link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    linked_sets = store(
        sets.join(link_counts.join(labels, "set_id"), "set_id", "left")
        .withColumn("n_links", F.expr("coalesce(n_links, 0) + copies - 1"))
        .filter("n_links > 0")
        .selectExpr(
            "digest", "copies", "n_links", "row_key", "coalesce(label, set_id) AS label"
        )
    ).frame
    representatives = linked_sets.groupBy("label").agg(
        F.expr("min(row_key) AS leader"), F.expr("count(1) AS n_sets")
    )
    joined = join_lookup(linked_sets, representatives, ["label"], size_col="n_sets")
    return joined.select("digest", "copies", "n_links", "leader")
