SELECT
    id,
    CASE WHEN level_1 IS NOT NULL THEN avg(label) OVER (PARTITION BY level_1) END AS level_1_risk_score,
    CASE WHEN level_2 IS NOT NULL THEN avg(label) OVER (PARTITION BY level_2) END AS level_2_risk_score,
    CASE WHEN level_3 IS NOT NULL THEN avg(label) OVER (PARTITION BY level_3) END AS level_3_risk_score,
    coalesce(length(level_1), 0)::INT AS level_1_strlen,
    coalesce(length(level_2), 0)::INT AS level_2_strlen,
    coalesce(length(level_3), 0)::INT AS level_3_strlen,
    coalesce(length(level_4), 0)::INT AS level_4_strlen,
    CASE WHEN level_1 IS NULL THEN 0 ELSE dense_rank() OVER (ORDER BY level_1 NULLS LAST) END - 1 AS level_1_code,
    CASE WHEN level_2 IS NULL THEN 0 ELSE dense_rank() OVER (ORDER BY level_2 NULLS LAST) END - 1 AS level_2_code,
    CASE WHEN level_3 IS NULL THEN 0 ELSE dense_rank() OVER (ORDER BY level_3 NULLS LAST) END - 1 AS level_3_code,
    CASE WHEN level_4 IS NULL THEN 0 ELSE dense_rank() OVER (ORDER BY level_4 NULLS LAST) END - 1 AS level_4_code
FROM hazard_reports
