WITH decided AS (
    SELECT pid, label, category_id FROM {{user_score_ranks}} JOIN user_profiles USING (pid)
)
SELECT
    pid AS user_id,
    category_id,
    (SELECT coalesce(2 * sum(label * category_id) / greatest(sum(label + category_id), 1), 0) FROM decided) AS oof_f1
FROM decided
WHERE label IS NULL
