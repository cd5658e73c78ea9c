"""What the queries of ``clusters`` give, in DuckDB SQL, where no random start is involved."""

from outskirts.queries import shared_sql as shared

NEAREST_CENTER_ASSIGNMENT = f"""
    WITH {shared.POINTS}, {shared.CENTERS}
    SELECT point_id, center_id, sqrt(squared) AS distance
    FROM {shared.nearest_center_subquery("scaled", "centers")}"""

KMEANS_WARM_START = f"""
    WITH RECURSIVE {shared.POINTS}, {shared.CENTERS},
    steps AS (
        SELECT 0 AS step, center_id, u, v, true AS moving FROM centers
        UNION ALL (
            WITH means AS (
                SELECT center_id, avg(u) AS u, avg(v) AS v
                FROM {shared.nearest_center_subquery("scaled", "steps")} GROUP BY center_id)
            SELECT step + 1, center_id, coalesce(m.u, s.u), coalesce(m.v, s.v),
                coalesce(max({shared.distance("m", "s")}) OVER () > 0.0001, false)
            FROM steps s LEFT JOIN means m USING (center_id)
            WHERE moving AND step < 20)),
    rested AS (FROM steps WHERE step = (SELECT max(step) FROM steps))
    SELECT center_id, r.u AS center_x, r.v AS center_y, count(point_id) AS n_points,
        coalesce(sum(squared), 0) AS cost, step AS n_rounds
    FROM rested r LEFT JOIN {shared.nearest_center_subquery("scaled", "rested")} USING (center_id)
    GROUP BY ALL"""

MICRO_CLUSTER_DISTANCES = f"""
    WITH RECURSIVE {shared.CLUSTERED_POINTS},
    live AS (SELECT *, {{u: sum_u / n, v: sum_v / n}} AS mean FROM micro)
    SELECT a.center_id AS center_a, b.center_id AS center_b,
        {shared.distance("a", "b")} AS center_distance,
        {shared.distance("a.mean", "b.mean")} AS mean_distance
    FROM live a JOIN live b ON a.center_id < b.center_id"""

CLUSTER_MERGE_MAPPING = f"""
    WITH RECURSIVE {shared.CLUSTERED_POINTS}
    SELECT center_id AS micro_cluster, count(*) AS n_points, cluster_id
    FROM clustered GROUP BY ALL"""

CLUSTER_MERGE_HISTORY = f"""
    WITH RECURSIVE {shared.POINTS}, {shared.merged_centers_cte("scaled", n_clusters=1)},
    clusters AS (
        SELECT merge_no, kept_id, merged_id, distance, cluster_id, count(*) AS n,
            count(*) * (var_pop(u) + var_pop(v)) AS scatter
        FROM merges JOIN assigned USING (center_id) WHERE merge_no > 0 GROUP BY ALL)
    SELECT merge_no, kept_id, merged_id, distance,
        max(n) FILTER (cluster_id = kept_id) AS n_points,
        count(*)::INT AS n_clusters, sum(scatter) AS within_ss
    FROM clusters GROUP BY merge_no, kept_id, merged_id, distance"""

MERGED_CLUSTER_LABELS = f"""
    WITH RECURSIVE {shared.CLUSTERED_POINTS}
    SELECT point_id, center_id AS micro_cluster, cluster_id,
        (dense_rank() OVER (ORDER BY cluster_id) - 1)::INT AS cluster_no
    FROM clustered"""

# The query itself may differ from this by its tolerance.
EXACT_SILHOUETTES = f"""
    WITH RECURSIVE {shared.CLUSTERED_POINTS},
    sums AS (
        SELECT p.point_id, p.cluster_id, p.cluster_id = q.cluster_id AS own, count(*) AS n,
            sum({shared.distance("p", "q")}) AS total
        FROM clustered p, clustered q GROUP BY p.point_id, p.cluster_id, q.cluster_id),
    means AS (
        SELECT cluster_id, min(total / nullif(n - 1, 0)) FILTER (own) AS a,
            min(total / n) FILTER (NOT own) AS b
        FROM sums GROUP BY point_id, cluster_id)
    SELECT cluster_id, count(*) AS n_points,
        avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS silhouette
    FROM means GROUP BY cluster_id"""

CLOSEST_GROUP_PAIR = f"""
    WITH {shared.GROUP_POINTS},
    means AS (SELECT group_id, avg(u) AS u, avg(v) AS v FROM scaled GROUP BY group_id)
    SELECT a.group_id AS group_a, b.group_id AS group_b, {shared.distance("a", "b")} AS distance
    FROM means a JOIN means b ON a.group_id < b.group_id
    ORDER BY distance, group_a, group_b LIMIT 1"""
