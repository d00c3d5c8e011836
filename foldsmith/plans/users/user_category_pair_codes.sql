SELECT
    pid,
    count(*) OVER (PARTITION BY make, gender) AS make_gender_count,
    dense_rank() OVER (ORDER BY make || '_' || gender) - 1 AS make_gender_category,
    count(*) OVER (PARTITION BY make, age) AS make_age_count,
    dense_rank() OVER (ORDER BY make || '_' || age) - 1 AS make_age_category,
    count(*) OVER (PARTITION BY make, province) AS make_province_count,
    dense_rank() OVER (ORDER BY make || '_' || province) - 1 AS make_province_category,
    count(*) OVER (PARTITION BY make, city) AS make_city_count,
    dense_rank() OVER (ORDER BY make || '_' || city) - 1 AS make_city_category,
    count(*) OVER (PARTITION BY make, model) AS make_model_count,
    dense_rank() OVER (ORDER BY make || '_' || model) - 1 AS make_model_category,
    count(*) OVER (PARTITION BY model, gender) AS model_gender_count,
    dense_rank() OVER (ORDER BY model || '_' || gender) - 1 AS model_gender_category,
    count(*) OVER (PARTITION BY model, age) AS model_age_count,
    dense_rank() OVER (ORDER BY model || '_' || age) - 1 AS model_age_category,
    count(*) OVER (PARTITION BY model, province) AS model_province_count,
    dense_rank() OVER (ORDER BY model || '_' || province) - 1 AS model_province_category,
    count(*) OVER (PARTITION BY model, city) AS model_city_count,
    dense_rank() OVER (ORDER BY model || '_' || city) - 1 AS model_city_category,
    count(*) OVER (PARTITION BY city, gender) AS city_gender_count,
    dense_rank() OVER (ORDER BY city || '_' || gender) - 1 AS city_gender_category,
    count(*) OVER (PARTITION BY city, age) AS city_age_count,
    dense_rank() OVER (ORDER BY city || '_' || age) - 1 AS city_age_category,
    count(*) OVER (PARTITION BY city, province) AS city_province_count,
    dense_rank() OVER (ORDER BY city || '_' || province) - 1 AS city_province_category,
    count(*) OVER (PARTITION BY province, gender) AS province_gender_count,
    dense_rank() OVER (ORDER BY province || '_' || gender) - 1 AS province_gender_category,
    count(*) OVER (PARTITION BY province, age) AS province_age_count,
    dense_rank() OVER (ORDER BY province || '_' || age) - 1 AS province_age_category,
    count(*) OVER (PARTITION BY age, gender) AS age_gender_count,
    dense_rank() OVER (ORDER BY age || '_' || gender) - 1 AS age_gender_category
FROM {{cleaned_categories}}
