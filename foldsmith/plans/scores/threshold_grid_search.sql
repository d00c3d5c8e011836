WITH grid AS (
    SELECT
        step::INT AS step,
        step / 20 AS threshold,
        count(*) FILTER (label = 1 AND score >= step / 20) AS tp,
        count(*) FILTER (label = 0 AND score >= step / 20) AS fp,
        count(*) FILTER (label = 1 AND score < step / 20) AS fn,
        2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
    FROM range(2, 20) AS steps(step) LEFT JOIN {{scored_users}} ON true
    GROUP BY steps.step
)
SELECT *, coalesce((SELECT threshold FROM grid WHERE f1 > 0 ORDER BY f1 DESC, step LIMIT 1), 0) AS best_threshold
FROM grid
