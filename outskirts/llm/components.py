"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.plans.scratch import store
from outskirts.plans.skew import join_lookup


def label_components(edges: DataFrame) -> DataFrame:
    """Assign a connected component ``label`` to each ``node`` in the edge list (``a``, ``b``).

    Each iteration reseeds the hash and merges every node into the lowest-hashing node among itself
    and its neighbours. This converges in a logarithmic number of iterations on any graph and never
    materialises a node's adjacency list.
    """
    mappings = []
    for step in count():
        min_hash_node = F.expr(
            f"if(xxhash64(a, {step}) < xxhash64(b, {step}), a, b) AS lower"
        )
        candidates = edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_hash_node
        )
        mapping = store(
            candidates.groupBy("node").agg(
                F.expr(f"min_by(lower, xxhash64(lower, {step})) AS label"),
                F.expr("count(1) AS degree"),
            )
        )
        mappings.append(mapping)
        for endpoint in "ab":
            edges = join_lookup(
                edges.withColumnRenamed(endpoint, "node"),
                mapping,
                ["node"],
                select=[f"label AS {endpoint}"],
                size_col="degree",
            ).drop("node")
        remaining_edges = store(edges.filter("a != b").distinct())
        if remaining_edges.n_rows == 0:
            break
        edges = remaining_edges.frame

    labels = mappings.pop().frame
    for mapping in reversed(mappings):
        final_labels = labels.select(
            F.col("node").alias("label"), F.col("label").alias("final")
        )
        labels = join_lookup(mapping.frame, final_labels, ["label"], "left")
        labels = labels.withColumn("label", F.coalesce("final", "label"))
    return labels.select("node", "label")
