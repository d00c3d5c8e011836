WITH chances AS (
    SELECT pid, fold, label, least(greatest(avg(score), 1e-7), 1 - 1e-7) AS p
    FROM user_profiles JOIN (SELECT DISTINCT * FROM user_scores WHERE isfinite(score)) USING (pid)
    WHERE label IS NOT NULL
    GROUP BY pid, fold, label
)
SELECT
    fold,
    count(*) AS n_users,
    avg(-ln(CASE label WHEN 1 THEN p ELSE 1 - p END)) AS log_loss,
    avg(((label = 1) = (p >= 0.5))::INT) AS accuracy
FROM chances
GROUP BY fold
