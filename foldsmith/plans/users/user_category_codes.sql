SELECT
    pid,
    count(*) OVER (PARTITION BY gender) AS gender_count,
    dense_rank() OVER (ORDER BY gender) - 1 AS gender_category,
    count(*) OVER (PARTITION BY age) AS age_count,
    dense_rank() OVER (ORDER BY age) - 1 AS age_category,
    count(*) OVER (PARTITION BY province) AS province_count,
    dense_rank() OVER (ORDER BY province) - 1 AS province_category,
    count(*) OVER (PARTITION BY city) AS city_count,
    dense_rank() OVER (ORDER BY city) - 1 AS city_category,
    count(*) OVER (PARTITION BY model) AS model_count,
    dense_rank() OVER (ORDER BY model) - 1 AS model_category,
    count(*) OVER (PARTITION BY make) AS make_count,
    dense_rank() OVER (ORDER BY make) - 1 AS make_category
FROM {{cleaned_categories}}
