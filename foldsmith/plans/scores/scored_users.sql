-- The known users that have a usable score, with the mean of their distinct scores.
SELECT pid, label, avg(score) AS score
FROM user_profiles JOIN (SELECT DISTINCT * FROM user_scores WHERE isfinite(score)) USING (pid)
GROUP BY pid, label
