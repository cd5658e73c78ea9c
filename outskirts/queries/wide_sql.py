"""DuckDB SQL equivalents of the ``wide`` queries that do not require matrix algebra."""

_FEATURES = """
    features AS (
        SELECT point_id, group_id, unnest(range(8))::INT AS feature_no,
            unnest(features) AS feature_value
        FROM wide_points
        WHERE len(features) = 8 AND len([f FOR f IN features IF isfinite(f)]) = 8)"""

WIDE_FEATURE_VECTORS = f"""
    WITH {_FEATURES},
    bounds AS (
        SELECT feature_no, min(feature_value) low, max(feature_value) high
        FROM features GROUP BY feature_no)
    SELECT point_id,
        list(coalesce((feature_value - low) / nullif(high - low, 0), 0) ORDER BY feature_no)
            AS scaled_features
    FROM features JOIN bounds USING (feature_no) GROUP BY point_id"""

WIDE_ZSCORE_OUTLIERS = f"""
    WITH {_FEATURES},
    moments AS (
        SELECT group_id, feature_no, avg(feature_value) mean, stddev_pop(feature_value) sd
        FROM features GROUP BY ALL HAVING max(feature_value) > min(feature_value))
    SELECT point_id, feature_no, group_id, feature_value, (feature_value - mean) / sd AS z
    FROM features JOIN moments USING (group_id, feature_no) WHERE abs(z) > 2.288"""
