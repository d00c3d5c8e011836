WITH labelled AS (
    SELECT scorer, label, score FROM {{pool_report_scores}} JOIN hazard_reports USING (id) WHERE label IS NOT NULL
), ranges AS (
    SELECT scorer, count(*) AS n_reports, min(score) AS min_score, max(score) AS max_score FROM labelled GROUP BY scorer
), candidates AS (
    SELECT scorer, max_score, min_score + unnest(range(((max_score - min_score) * 10)::BIGINT + 2)) / 10 AS threshold
    FROM ranges
), best AS (
    SELECT scorer, threshold, 2 * sum(label * (score >= threshold)::INT) / sum(label + (score >= threshold)::INT) AS f1
    FROM candidates JOIN labelled USING (scorer)
    WHERE threshold < max_score
    GROUP BY scorer, threshold
    HAVING f1 > 0
    QUALIFY row_number() OVER (PARTITION BY scorer ORDER BY f1 DESC, threshold) = 1
)
SELECT ranges.*, coalesce(threshold, 0) AS best_threshold, coalesce(f1, 0) AS best_f1
FROM ranges LEFT JOIN best USING (scorer)
