WITH cells AS (
    SELECT
        unnest(['gender', 'age', 'model']) AS column_name,
        unnest([coalesce(gender::VARCHAR, '-1'), coalesce(age::VARCHAR, '-1'), model]) AS category
    FROM user_profiles
    WHERE label IS NOT NULL
)
SELECT
    column_name, category,
    count(*) AS n_users,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) AS count_rank,
    row_number() OVER (PARTITION BY column_name ORDER BY category) AS value_rank
FROM cells
WHERE category IS NOT NULL
GROUP BY column_name, category
