"""DuckDB reference SQL for the ``files`` queries."""

from outskirts.queries import shared_sql as shared

CSV_HEADERLESS_LOAD = f"WITH {shared.PLAIN_POINTS} SELECT file_id, x, y FROM plain"

CSV_HEADER_LOAD = f"""
    WITH {shared.csv_lines_cte("lines", "headed_csv_lines", header=True)}
    SELECT file_id, x, y FROM lines WHERE x IS NOT NULL AND y IS NOT NULL"""

CSV_REJECT_QUARANTINE = f"""
    WITH {shared.csv_lines_cte("plain", "plain_csv_lines", header=False)},
    {shared.csv_lines_cte("headed", "headed_csv_lines", header=True)}
    SELECT file_kind, line_id, file_id, line_no, line_text,
        CASE WHEN trim(line_text, ' ') = '' THEN 'blank'
            WHEN field_y IS NULL THEN 'one_field'
            WHEN trim(field_x, ' ') = '' OR trim(field_y, ' ') = '' THEN 'empty_field'
            ELSE 'not_a_number' END AS reason
    FROM (SELECT 'plain' AS file_kind, * FROM plain UNION ALL SELECT 'headed', * FROM headed)
    WHERE x IS NULL OR y IS NULL"""

RESUMABLE_ZSCORE_JOB = f"""
    WITH RECURSIVE {shared.CLUSTERED_POINTS},
    {shared.shape_flags_cte("flagged", "clustered", "clustered", "cluster_id")}
    SELECT point_id, x, y, center_id AS micro_cluster, cluster_id, is_outlier FROM flagged"""

SAVED_MODEL_SCORING = f"""
    WITH RECURSIVE {shared.CLUSTERED_POINTS}, {shared.PLAIN_POINTS},
    {shared.scaled("fresh", "plain", "used")},
    placed AS (FROM {shared.nearest_center_subquery("fresh", "micro")} JOIN mapping USING (center_id)),
    {shared.shape_flags_cte("flagged", "placed", "clustered", "cluster_id")}
    SELECT x, y, cluster_id, is_outlier FROM flagged"""
