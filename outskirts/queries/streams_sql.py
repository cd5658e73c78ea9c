"""Batch DuckDB SQL equivalents of the ``streams`` queries after all input is processed."""

from outskirts.queries import files_sql
from outskirts.queries import shared_sql as shared

_FEED = shared.valid_points_cte("feed", "point_feed")
_SCALED_FEED = (
    f"""{shared.GROUP_POINTS}, {_FEED}, {shared.scaled("fresh", "feed", "used")}"""
)
_FLAGGED_FEED = (
    f"""{_SCALED_FEED}, {shared.shape_flags_cte("flagged", "fresh", "scaled")}"""
)
_ON_TIME_PREDICATE = "epoch_us(arrived_at) - epoch_us(measured_at) <= 24 * 3600 * 1e6"

STREAM_CSV_INGEST = f"""
    SELECT file_id, count(*) AS n_points, min(x) min_x, max(x) max_x, min(y) min_y, max(y) max_y
    FROM ({files_sql.CSV_HEADER_LOAD}) GROUP BY file_id"""

STREAM_TWO_LEVEL_CLUSTERING = f"""
    WITH RECURSIVE {shared.POINTS}, {shared.PLAIN_POINTS},
    {shared.scaled("fresh", "plain", "used")}, {shared.merged_centers_cte("fresh")}
    SELECT center_id AS micro_cluster, n AS n_points, sum_u / n AS mean_x, sum_v / n AS mean_y,
        cluster_id
    FROM micro JOIN mapping USING (center_id)"""

STREAM_ZSCORE_ALERTS = f"""
    WITH {_FLAGGED_FEED} SELECT point_id, group_id, x, y, cutoff FROM flagged WHERE is_outlier"""

STREAM_DENSITY_ALERTS = f"""
    WITH {_SCALED_FEED}, {shared.density_roles_cte("scaled")}
    SELECT a.point_id, a.group_id, a.x, a.y, count(b.point_id) > 0 AS has_core
    FROM fresh a LEFT JOIN roles b ON a.group_id = b.group_id AND b.is_core
    GROUP BY ALL HAVING count(*) FILTER ({shared.distance("a", "b")} <= b.eps) = 0"""

STREAM_RECONSTRUCTION_ALERTS = f"""
    WITH {_SCALED_FEED}, {shared.GROUP_ERRORS}, {shared.reconstruction_cte("rebuilt", "fresh")}
    SELECT point_id, group_id, x, y, recon_error, threshold
    FROM rebuilt JOIN thresholds USING (group_id) WHERE recon_error > threshold"""

STREAM_GROUP_STATISTICS = f"""
    WITH {_FEED}
    SELECT group_id, count(*) AS n_points, avg(x) AS mean_x, avg(y) AS mean_y,
        stddev_samp(x) AS stddev_x, stddev_samp(y) AS stddev_y,
        min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y
    FROM feed GROUP BY group_id"""

STREAM_HOURLY_OUTLIER_RATES = f"""
    WITH {_FLAGGED_FEED}
    SELECT group_id, timezone('UTC', date_trunc('hour', timezone('UTC', measured_at))) hour_start,
        count(*) AS n_points, count(*) FILTER (is_outlier) AS n_outliers,
        n_outliers / n_points AS outlier_rate
    FROM flagged WHERE {_ON_TIME_PREDICATE} GROUP BY 1, 2"""

STREAM_DAILY_OUTLIERS = f"""
    WITH {_FEED},
    dated AS (SELECT *, timezone('UTC', measured_at)::DATE measured_on FROM feed WHERE {_ON_TIME_PREDICATE}),
    moments AS (
        SELECT group_id, measured_on, avg(x) mean_x, avg(y) mean_y,
            {shared.stddev_expr("x", "pop")} sd_x, {shared.stddev_expr("y", "pop")} sd_y
        FROM dated GROUP BY group_id, measured_on)
    SELECT point_id, group_id, measured_on, x, y,
        greatest(abs(x - mean_x) / sd_x, abs(y - mean_y) / sd_y) AS max_abs_z
    FROM dated JOIN moments USING (group_id, measured_on) WHERE max_abs_z > 2.288"""

STREAM_RUNNING_ZSCORE = f"""
    WITH {_FEED}
    SELECT a.point_id, a.group_id, count(*) AS n_history,
        greatest(
            abs(a.x - avg(b.x)) / {shared.stddev_expr("b.x", "pop")},
            abs(a.y - avg(b.y)) / {shared.stddev_expr("b.y", "pop")}) AS max_abs_z
    FROM feed a JOIN feed b ON a.group_id = b.group_id AND b.arrived_at < a.arrived_at
    GROUP BY a.point_id, a.group_id, a.x, a.y HAVING n_history >= 30 AND max_abs_z > 2.288"""

STREAM_KMEANS_UPDATE = f"""
    WITH RECURSIVE {_SCALED_FEED}, {shared.CENTERS},
    dated AS (
        SELECT *, dense_rank() OVER (ORDER BY timezone('UTC', arrived_at)::DATE) AS day FROM fresh),
    days AS (
        SELECT 0 AS done, center_id, u, v, 0::BIGINT AS n FROM centers
        UNION ALL (
            WITH today AS (FROM dated WHERE day = (SELECT max(done) + 1 FROM days)),
            received AS (
                SELECT center_id, count(*) AS added, sum(u) AS sum_u, sum(v) AS sum_v
                FROM {shared.nearest_center_subquery("today", "days")} GROUP BY center_id)
            SELECT done + 1, center_id, coalesce((n * u + sum_u) / (n + added), u),
                coalesce((n * v + sum_v) / (n + added), v), n + coalesce(added, 0)
            FROM days LEFT JOIN received USING (center_id)
            WHERE done < (SELECT max(day) FROM dated)))
    SELECT center_id, u AS center_x, v AS center_y, n AS n_points
    FROM days WHERE done = (SELECT max(done) FROM days)"""
