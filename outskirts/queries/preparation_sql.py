"""DuckDB reference SQL for the ``preparation`` queries."""

from outskirts.queries import shared_sql as shared

DROP_INCOMPLETE_ROWS = """
    FROM group_points
    WHERE point_id IS NOT NULL AND group_id IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)"""

COLUMN_BOUNDS = " UNION ALL ".join(
    f"""
    SELECT '{axis}' AS axis,
        count(*) FILTER ({axis} IS NULL) AS n_null,
        count(*) FILTER (isnan({axis})) AS n_nan,
        count(*) FILTER (isinf({axis})) AS n_infinite,
        count(*) FILTER (used) AS n_used,
        min({axis}) FILTER (used) AS min_value,
        max({axis}) FILTER (used) AS max_value
    FROM (SELECT *, isfinite(x) AND isfinite(y) AS used FROM points)""" for axis in "xy"
)

MINMAX_SCALE_POINTS = f"""
    WITH {shared.POINTS} SELECT point_id, x, y, u AS x_scaled, v AS y_scaled FROM scaled"""

UNSCALE_CENTERS = f"""
    WITH {shared.POINTS}, {shared.CENTERS}
    SELECT center_id, u * (x1 - x0) + x0 AS x, v * (y1 - y0) + y0 AS y
    FROM centers, (SELECT min(x) x0, max(x) x1, min(y) y0, max(y) y1 FROM used)"""

WATCHED_GROUP_MEMBERS = f"""
    WITH {shared.GROUP_POINTS}
    SELECT point_id, group_id, x, y, u AS x_scaled, v AS y_scaled
    FROM scaled JOIN point_groups USING (group_id) WHERE watched"""

GROUP_CENTROIDS = f"""
    WITH {shared.GROUP_POINTS}
    SELECT group_id, row_number() OVER (ORDER BY group_id) - 1 AS group_no, count(*) AS n_points,
        avg(x) AS mean_x, avg(y) AS mean_y, avg(u) AS mean_x_scaled, avg(v) AS mean_y_scaled
    FROM scaled GROUP BY group_id"""

GROUP_MOMENTS = f"""
    WITH {shared.GROUP_POINTS}
    SELECT group_id, count(*) AS n_points, avg(u) AS mean_x, avg(v) AS mean_y,
        stddev_samp(u) AS stddev_x, stddev_samp(v) AS stddev_y,
        stddev_pop(u) AS pop_stddev_x, stddev_pop(v) AS pop_stddev_y
    FROM scaled GROUP BY group_id"""

GROUP_DRIFT_REPORT = f"""
    WITH {shared.GROUP_POINTS}, {shared.valid_points_cte("feed", "point_feed")},
    {shared.scaled("fresh", "feed", "used")},
    baseline AS (
        SELECT group_id, count(*) n, avg(x) mean_x, avg(y) mean_y,
            {shared.stddev_expr("x")} sd_x, {shared.stddev_expr("y")} sd_y
        FROM used GROUP BY group_id)
    SELECT group_id, coalesce(n, 0) AS n_baseline, count(*) AS n_new,
        (avg(x) - mean_x) / sd_x AS shift_x, (avg(y) - mean_y) / sd_y AS shift_y,
        count(*) FILTER (x < x0 OR x > x1 OR y < y0 OR y > y1) AS n_out_of_bounds
    FROM fresh LEFT JOIN baseline USING (group_id)
    GROUP BY group_id, n, mean_x, mean_y, sd_x, sd_y"""

APPLY_POINT_CHANGES = f"WITH {shared.CORRECTED_POINTS} FROM corrected"
