"""DuckDB SQL fragments shared by the reference queries, kept as simple as possible.

Most fragments define one or more common table expressions (CTEs), named in their docstrings.
"""


def valid_points_cte(name: str, table: str, grouped: bool = True) -> str:
    """Build CTE ``name``: distinct rows with finite coordinates and, if ``grouped``, a group id."""
    return f"""
    {name} AS (
        SELECT DISTINCT * FROM {table}
        WHERE isfinite(x) AND isfinite(y) {"AND group_id IS NOT NULL" if grouped else ""})"""


def scaled(name: str, source: str, fit_source: str) -> str:
    """Build CTE ``name``, adding the bounds and min-max scaled x and y as ``u`` and ``v``."""
    return f"""
    {name} AS (
        SELECT *,
            coalesce((x - x0) / nullif(x1 - x0, 0), 0) AS u,
            coalesce((y - y0) / nullif(y1 - y0, 0), 0) AS v
        FROM {source}, (SELECT min(x) x0, max(x) x1, min(y) y0, max(y) y1 FROM {fit_source}))"""


def stddev_expr(col: str, kind: str = "samp") -> str:
    """Build a standard deviation aggregate that returns null if all values are equal."""
    return f"CASE WHEN max({col}) > min({col}) THEN stddev_{kind}({col}) END"


def distance(a: str, b: str) -> str:
    """Build an expression for the Euclidean distance between two rows in scaled units."""
    return (
        f"sqrt(({a}.u - {b}.u) * ({a}.u - {b}.u) + ({a}.v - {b}.v) * ({a}.v - {b}.v))"
    )


def csv_lines_cte(name: str, table: str, header: bool) -> str:
    """Build CTE ``name``: CSV data lines with raw fields and parsed x and y (null if invalid)."""
    decimal_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    field_x, field_y = (
        rf"""regexp_replace(string_split(line_text, ',')[{index}], '(?s)^"(.*)"$', '\1')"""
        for index in (1, 2)
    )
    x, y = (
        f"""CASE WHEN regexp_full_match({field}, '{decimal_pattern}')
            AND isfinite(TRY_CAST({field} AS DOUBLE)) THEN TRY_CAST({field} AS DOUBLE) END"""
        for field in ("field_x", "field_y")
    )
    return f"""
    {name} AS (
        SELECT *, {x} AS x, {y} AS y
        FROM (
            SELECT *, {field_x} AS field_x, {field_y} AS field_y,
                row_number() OVER (PARTITION BY file_id ORDER BY line_id) AS line_no
            FROM {table})
        WHERE line_no > {int(header)})"""


def shape_flags_cte(
    name: str, source: str, fit_source: str, key: str = "group_id"
) -> str:
    """Build CTEs ``name_rules`` and ``name``, which fit and apply the shape-aware z-score rule."""
    return f"""
    {name}_rules AS (
        SELECT {key}, avg(u) mean_u, avg(v) mean_v, {stddev_expr("u")} sd_u, {stddev_expr("v")} sd_v,
            max(u) - min(u) AS width, max(v) - min(v) AS height,
            width / nullif(height, 0) AS aspect_ratio,
            CASE WHEN aspect_ratio > 1.7 THEN 3 ELSE 2.28 END::DOUBLE AS cutoff
        FROM {fit_source} GROUP BY {key}),
    {name} AS (
        SELECT *,
            coalesce(abs(u - mean_u) / sd_u, 0) AS abs_z_x,
            coalesce(abs(v - mean_v) / sd_v, 0) AS abs_z_y,
            greatest(abs_z_x, abs_z_y) AS score,
            coalesce(score > cutoff, false) AS is_outlier
        FROM {source} LEFT JOIN {name}_rules USING ({key}))"""


def density_roles_cte(
    source: str,
    key: str = "group_id",
    settings: str = "0.035::DOUBLE AS eps, 57 AS min_samples",
) -> str:
    """Build CTE ``roles``: DBSCAN parameters and ``point_role``, via a per-cluster self-join."""
    join_cond = f"a.{key} = b.{key} AND a.eps = b.eps AND a.min_samples = b.min_samples"
    return f"""
    tried AS (SELECT point_id, {key}, x, y, u, v, {settings} FROM {source}),
    counted AS (
        SELECT a.*, count(*) >= a.min_samples AS is_core
        FROM tried a JOIN tried b ON {join_cond} AND {distance("a", "b")} <= a.eps
        GROUP BY a.point_id, a.{key}, a.x, a.y, a.u, a.v, a.eps, a.min_samples),
    roles AS (
        SELECT *, 'core' AS point_role FROM counted WHERE is_core
        UNION ALL
        SELECT a.*, CASE WHEN count(b.point_id) > 0 THEN 'border' ELSE 'noise' END
        FROM (FROM counted WHERE NOT is_core) a
        LEFT JOIN (FROM counted WHERE is_core) b ON {join_cond} AND {distance("a", "b")} <= a.eps
        GROUP BY ALL)"""


def reconstruction_cte(name: str, source: str) -> str:
    """Build CTE ``name``, adding ``recon_error`` based on the principal axes in ``axes``."""
    return f"""
    {name} AS (
        SELECT *,
            (u - mean_u) * axis_u + (v - mean_v) * axis_v AS along,
            pow((v - mean_v) * axis_u - (u - mean_u) * axis_v, 2) / 2 AS raw_error,
            CASE WHEN raw_error < 1e-24 THEN 0 ELSE raw_error END AS recon_error
        FROM {source} JOIN axes USING (group_id))"""


def nearest_center_subquery(source: str, centers: str) -> str:
    """Build a subquery adding each row's nearest ``center_id`` and ``squared`` distance to it."""
    return f"""(
        SELECT p.*, c.center_id, (p.u - c.u) * (p.u - c.u) + (p.v - c.v) * (p.v - c.v) AS squared
        FROM {source} p, {centers} c
        QUALIFY row_number() OVER (PARTITION BY p.point_id ORDER BY squared, c.center_id) = 1)"""


def merged_centers_cte(source: str, n_clusters: int = 5) -> str:
    """Build agglomerative clustering CTEs ``assigned``, ``micro``, ``merges`` and ``mapping``.

    ``merges`` holds the full centre-to-cluster mapping after each step, with the pair merged.
    """
    return f"""
    {CENTERS},
    assigned AS {nearest_center_subquery(source, "centers")},
    micro AS (
        SELECT center_id, c.u, c.v, count(*) AS n, sum(a.u) AS sum_u, sum(a.v) AS sum_v
        FROM assigned a JOIN centers c USING (center_id) GROUP BY ALL),
    merges AS (
        SELECT 0 AS merge_no, center_id, center_id AS cluster_id,
            NULL::BIGINT AS kept_id, NULL::BIGINT AS merged_id, NULL::DOUBLE AS distance
        FROM micro
        UNION ALL (
            WITH live AS (
                SELECT cluster_id, count(*) = 1 AS untouched, {{u: min(u), v: min(v)}} AS center,
                    {{u: sum(sum_u) / sum(n), v: sum(sum_v) / sum(n)}} AS mean
                FROM merges JOIN micro USING (center_id) GROUP BY cluster_id),
            closest AS (
                SELECT a.cluster_id AS low, b.cluster_id AS high,
                    CASE WHEN a.untouched AND b.untouched THEN {distance("a.center", "b.center")}
                    ELSE {distance("a.mean", "b.mean")} END AS gap
                FROM live a JOIN live b ON a.cluster_id < b.cluster_id
                WHERE (SELECT count(*) FROM live) > {n_clusters}
                QUALIFY row_number() OVER (ORDER BY gap, low, high) = 1)
            SELECT merge_no + 1, center_id, if(cluster_id = high, low, cluster_id), low, high, gap
            FROM merges, closest)),
    mapping AS (
        SELECT center_id, cluster_id FROM merges
        WHERE merge_no = (SELECT max(merge_no) FROM merges))"""


CENTERS = """
    centers AS (
        SELECT center_id, cx AS u, cy AS v FROM start_centers
        WHERE isfinite(cx) AND isfinite(cy))"""

# CTEs ``used`` (valid rows) and ``scaled`` for each of the two point tables.
POINTS = f"""{valid_points_cte("used", "points", grouped=False)}, {scaled("scaled", "used", "used")}"""
GROUP_POINTS = f"""{valid_points_cte("used", "group_points")}, {scaled("scaled", "used", "used")}"""

# CTE ``clustered``: points with their nearest stored centre and final cluster.
CLUSTERED_POINTS = f"""{POINTS}, {merged_centers_cte("scaled")},
    clustered AS (FROM assigned JOIN mapping USING (center_id))"""

# CTE ``plain``: valid points parsed from the headerless CSV files.
PLAIN_POINTS = f"""{csv_lines_cte("lines", "plain_csv_lines", header=False)},
    plain AS (
        SELECT line_id AS point_id, file_id, x, y FROM lines
        WHERE x IS NOT NULL AND y IS NOT NULL)"""

# CTEs for the scaled groups' principal ``axes``, reconstruction ``errors`` and ``thresholds``.
GROUP_ERRORS = f"""
    axes AS (
        SELECT group_id, count(*) AS n_points, avg(u) AS mean_u, avg(v) AS mean_v,
            if(max(u) > min(u) AND max(v) > min(v), covar_pop(u, v), 0) AS covariance,
            atan2(2 * covariance, var_pop(u) - var_pop(v)) / 2 AS angle,
            cos(angle) AS axis_u, sin(angle) AS axis_v
        FROM scaled GROUP BY group_id),
    {reconstruction_cte("errors", "scaled")},
    thresholds AS (
        SELECT group_id, quantile_cont(recon_error, 0.999::DOUBLE) AS threshold
        FROM errors GROUP BY group_id)"""

# CTE ``corrected``: grouped points after applying the latest upsert or delete for each point.
CORRECTED_POINTS = """
    winners AS (
        FROM point_changes
        QUALIFY row_number() OVER (
            PARTITION BY point_id ORDER BY changed_at DESC, change_id DESC) = 1),
    corrected AS (
        SELECT point_id, group_id, x, y, changed_at FROM winners WHERE NOT withdrawn
        UNION ALL
        SELECT point_id, group_id, x, y, NULL
        FROM group_points ANTI JOIN winners USING (point_id))"""
