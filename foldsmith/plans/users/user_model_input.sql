SELECT
    pid, label,
    [
        CASE WHEN gender IS NULL THEN 0 ELSE dense_rank() OVER (ORDER BY gender NULLS LAST) END - 1,
        CASE WHEN age IS NULL THEN 0 ELSE dense_rank() OVER (ORDER BY age NULLS LAST) END - 1,
        CASE WHEN province IS NULL THEN 0 ELSE dense_rank() OVER (ORDER BY province NULLS LAST) END - 1,
        CASE WHEN city IS NULL THEN 0 ELSE dense_rank() OVER (ORDER BY city NULLS LAST) END - 1
    ]::DOUBLE[] || vec AS features
FROM user_profiles JOIN {{mean_tag_vectors}} USING (pid)
