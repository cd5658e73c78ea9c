"""DuckDB reference SQL for the ``density`` queries, using all pairwise distances per cluster."""

from outskirts.queries import shared_sql as shared

_ROLES = f"""{shared.GROUP_POINTS}, {shared.density_roles_cte("scaled")}"""

# Connected components: propagate the minimum id between neighbouring core points until convergence.
_LABELS = f"""
    links AS (
        SELECT a.point_id, a.is_core, b.point_id AS core_id
        FROM roles a JOIN roles b ON a.group_id = b.group_id
        WHERE b.is_core AND {shared.distance("a", "b")} <= a.eps),
    news(core_id, root) USING KEY (core_id) AS (
        SELECT point_id, point_id FROM roles WHERE is_core
        UNION ALL
        SELECT l.point_id, min(n.root)
        FROM news n JOIN links l USING (core_id)
        JOIN recurring.news known ON known.core_id = l.point_id
        WHERE n.root < known.root GROUP BY l.point_id),
    numbers AS (
        SELECT core_id, dense_rank() OVER (PARTITION BY group_id ORDER BY root) - 1 AS number
        FROM news JOIN roles ON point_id = core_id),
    lowest AS (
        SELECT point_id, min(number) AS number FROM links JOIN numbers USING (core_id) GROUP BY 1),
    labelled AS (
        SELECT *, coalesce(number, -1)::INT AS density_label
        FROM roles LEFT JOIN lowest USING (point_id))"""


def _build_curve_ctes(rank: int) -> str:
    return f"""{shared.GROUP_POINTS},
    distances AS (
        SELECT a.point_id, a.group_id,
            min({shared.distance("a", "b")}, {rank + 1})[{rank + 1}] AS distance
        FROM scaled a JOIN scaled b USING (group_id) GROUP BY ALL),
    curve AS (
        SELECT group_id,
            row_number() OVER (PARTITION BY group_id ORDER BY distance) - 1 AS curve_position,
            distance
        FROM distances)"""


def _build_knee_query(rank: int) -> str:
    return f"""
    WITH {_build_curve_ctes(rank)},
    ends AS (
        SELECT group_id, count(*) n, min(distance) low, max(distance) high
        FROM curve WHERE distance IS NOT NULL GROUP BY group_id)
    SELECT group_id, n AS n_points, distance AS eps, high AS max_distance
    FROM curve JOIN ends USING (group_id)
    QUALIFY row_number() OVER (
        PARTITION BY group_id
        ORDER BY low + (high - low) * curve_position / (n - 1) - distance DESC,
            curve_position) = 1"""


DBSCAN_POINT_ROLES = f"WITH {_ROLES} SELECT point_id, group_id, point_role FROM roles"

DBSCAN_OUTLIER_REPORT = f"""
    WITH {_ROLES},
    clusters AS (
        SELECT group_id, row_number() OVER (ORDER BY group_id) - 1 AS group_no,
            count(*) FILTER (point_role = 'noise') AS n_outliers
        FROM roles GROUP BY group_id)
    SELECT group_id, point_id, group_no, n_outliers, x, y
    FROM clusters LEFT JOIN (FROM roles WHERE point_role = 'noise') USING (group_id)"""

_GROUP_SETTINGS = """
    CASE WHEN isfinite(g.eps) AND g.eps > 0 THEN g.eps ELSE 0.035 END AS eps,
    CASE WHEN g.min_samples >= 1 THEN g.min_samples ELSE 57 END AS min_samples"""
_SETTINGS_JOIN = "scaled LEFT JOIN point_groups g USING (group_id)"
DBSCAN_GROUP_SETTINGS = f"""
    WITH {shared.GROUP_POINTS}, {shared.density_roles_cte(_SETTINGS_JOIN, settings=_GROUP_SETTINGS)}
    SELECT point_id, group_id, x, y, eps, min_samples FROM roles WHERE point_role = 'noise'"""

DBSCAN_PARAMETER_SWEEP = f"""
    WITH {shared.GROUP_POINTS},
    grid AS (
        FROM unnest([0.004, 0.005, 0.02, 0.035]::DOUBLE[]) e(eps), unnest([57, 80]) m(min_samples)),
    {shared.density_roles_cte("scaled, grid", settings="eps, min_samples")}
    SELECT group_id, eps, min_samples,
        count(*) FILTER (point_role = 'core') AS n_core,
        count(*) FILTER (point_role = 'border') AS n_border,
        count(*) FILTER (point_role = 'noise') AS n_noise
    FROM roles GROUP BY group_id, eps, min_samples"""

# Lower and upper bounds for the approximate noise flags; any result between them is valid.
DEFINITE_AND_POSSIBLE_NOISE = f"""
    WITH {shared.GROUP_POINTS}, grid AS (FROM unnest([0.03325, 0.03675]::DOUBLE[]) e(eps)),
    {shared.density_roles_cte("scaled, grid", settings="eps, 57 AS min_samples")}
    SELECT point_id, bool_and(point_role = 'noise') AS sure, bool_or(point_role = 'noise') possible
    FROM roles GROUP BY point_id"""

NOISE_DISTANCE_TO_CORE = f"""
    WITH {_ROLES}
    SELECT a.point_id, a.group_id, a.x, a.y, min({shared.distance("a", "b")}) AS distance
    FROM roles a LEFT JOIN roles b ON a.group_id = b.group_id AND b.is_core
    WHERE a.point_role = 'noise' GROUP BY ALL"""

DBSCAN_CLUSTER_LABELS = f"""
    WITH RECURSIVE {_ROLES}, {_LABELS}
    SELECT point_id, group_id, is_core, density_label FROM labelled"""

WHOLE_TABLE_DENSITY_CLUSTERS = f"""
    WITH RECURSIVE {shared.POINTS},
    {shared.density_roles_cte("(SELECT *, 0 AS group_id FROM scaled)")}, {_LABELS}
    SELECT density_label, count(*) AS n_points, count(*) FILTER (is_core) AS n_core,
        avg(x) AS mean_x, avg(y) AS mean_y
    FROM labelled GROUP BY density_label"""

SCATTER_PLOT_GRID = f"""
    WITH RECURSIVE {shared.CLUSTERED_POINTS}, {shared.density_roles_cte("clustered", "cluster_id")}
    SELECT cluster_id, least(floor(256 * u), 255)::INT AS cell_x,
        least(floor(256 * v), 255)::INT AS cell_y,
        count(*) AS n_points, count(*) FILTER (point_role = 'noise') AS n_outliers
    FROM roles GROUP BY 1, 2, 3"""

CORE_DISTANCE_PER_POINT = f"""
    WITH {_build_curve_ctes(rank=56)} SELECT point_id, group_id, distance AS core_distance FROM distances"""

NEAREST_NEIGHBOR_CURVE = f"WITH {_build_curve_ctes(rank=1)} FROM curve"

EPS_KNEE_PER_GROUP = _build_knee_query(rank=1)

CORE_DISTANCE_KNEE_PER_GROUP = _build_knee_query(rank=56)
