"""DuckDB SQL equivalents of the ``zscores`` queries."""

from outskirts.queries import shared_sql as shared

_FLAGGED = f"""{shared.GROUP_POINTS}, {shared.shape_flags_cte("flagged", "scaled", "scaled")}"""


def _build_zscore_ctes(stddev_kind: str) -> str:
    return f"""{shared.GROUP_POINTS},
    moments AS (
        SELECT group_id, avg(x) mean_x, avg(y) mean_y,
            {shared.stddev_expr("x", stddev_kind)} sd_x, {shared.stddev_expr("y", stddev_kind)} sd_y
        FROM used GROUP BY group_id),
    scored AS (
        SELECT *, (x - mean_x) / sd_x AS z_x, (y - mean_y) / sd_y AS z_y,
            greatest(abs(z_x), abs(z_y), 0) AS max_abs_z
        FROM used JOIN moments USING (group_id))"""


GROUP_ZSCORES = f"""
    WITH {_build_zscore_ctes("samp")}
    SELECT point_id, group_id, z_x, z_y, abs(z_x) AS abs_z_x, abs(z_y) AS abs_z_y FROM scored"""

GROUP_SHAPE_CUTOFFS = f"""
    WITH {_FLAGGED} SELECT group_id, width, height, aspect_ratio, cutoff FROM flagged_rules"""

ADAPTIVE_ZSCORE_OUTLIERS = f"""
    WITH {_FLAGGED}
    SELECT point_id, group_id, x, y, cutoff,
        abs_z_x > cutoff AS is_outlier_x, abs_z_y > cutoff AS is_outlier_y
    FROM flagged WHERE is_outlier"""

FIXED_ZSCORE_OUTLIERS = f"""
    WITH {_build_zscore_ctes("pop")}
    SELECT point_id, group_id, x, y, max_abs_z FROM scored WHERE max_abs_z > 2.288"""

ZSCORE_CUTOFF_SWEEP = f"""
    WITH {_build_zscore_ctes("samp")}
    SELECT group_id, cutoff, count(*) AS n_points,
        count(*) FILTER (max_abs_z > cutoff) AS n_outliers
    FROM scored, unnest([2, 2.28, 2.5, 3, 3.5, 4]::DOUBLE[]) tried(cutoff)
    GROUP BY group_id, cutoff"""

TOP_OUTLIERS_PER_GROUP = f"""
    WITH {_FLAGGED}
    SELECT point_id, group_id,
        row_number() OVER (PARTITION BY group_id ORDER BY score DESC, point_id)::INT outlier_rank,
        x, y, score
    FROM flagged WHERE is_outlier QUALIFY outlier_rank <= 20"""

_TRIMMING_PASSES = ",".join(
    f"""{shared.shape_flags_cte(f"pass{n}", f"left{n - 1}", f"left{n - 1}")},
    left{n} AS (SELECT point_id, group_id, x, y, u, v FROM pass{n} WHERE NOT is_outlier)"""
    for n in range(1, 6)
)
_TRIMMED = " UNION ALL ".join(
    f"SELECT point_id, group_id, x, y, {n} AS removed_in_round FROM pass{n} WHERE is_outlier"
    for n in range(1, 6)
)
REPEATED_ZSCORE_TRIMMING = f"""
    WITH {shared.GROUP_POINTS}, left0 AS (FROM scaled), {_TRIMMING_PASSES} {_TRIMMED}"""

INLIER_EXPORT = f"""
    WITH {_FLAGGED}
    SELECT CASE WHEN is_outlier THEN 'outliers' WHEN NOT is_outlier THEN 'inliers'
            ELSE 'incomplete' END AS destination,
        g.group_id, count(*) AS n_rows
    FROM group_points g LEFT JOIN flagged USING (point_id) GROUP BY ALL"""

OUTLIER_CHANGES_AFTER_CORRECTIONS = f"""
    WITH {_FLAGGED}, {shared.CORRECTED_POINTS}, {shared.valid_points_cte("used_after", "corrected")},
    {shared.scaled("scaled_after", "used_after", "used_after")},
    {shared.shape_flags_cte("flagged_after", "scaled_after", "scaled_after")}
    SELECT point_id,
        CASE WHEN a.is_outlier THEN 'flagged' WHEN NOT a.is_outlier THEN 'cleared'
            ELSE 'gone' END AS outcome
    FROM flagged b FULL JOIN flagged_after a USING (point_id)
    WHERE coalesce(b.is_outlier, false) != coalesce(a.is_outlier, false)"""
