SELECT
    pid,
    count(*) OVER same_age AS age_in_age_count,
    count(DISTINCT age) OVER same_age AS age_in_age_nunique,
    age_in_age_nunique / age_in_age_count AS age_in_age_ratio,
    count(*) OVER same_age AS age_in_province_count,
    count(DISTINCT province) OVER same_age AS age_in_province_nunique,
    age_in_province_nunique / age_in_province_count AS age_in_province_ratio,
    count(*) OVER same_age AS age_in_city_count,
    count(DISTINCT city) OVER same_age AS age_in_city_nunique,
    age_in_city_nunique / age_in_city_count AS age_in_city_ratio,
    count(*) OVER same_age AS age_in_model_count,
    count(DISTINCT model) OVER same_age AS age_in_model_nunique,
    age_in_model_nunique / age_in_model_count AS age_in_model_ratio,
    count(*) OVER same_province AS province_in_age_count,
    count(DISTINCT age) OVER same_province AS province_in_age_nunique,
    province_in_age_nunique / province_in_age_count AS province_in_age_ratio,
    count(*) OVER same_province AS province_in_province_count,
    count(DISTINCT province) OVER same_province AS province_in_province_nunique,
    province_in_province_nunique / province_in_province_count AS province_in_province_ratio,
    count(*) OVER same_province AS province_in_city_count,
    count(DISTINCT city) OVER same_province AS province_in_city_nunique,
    province_in_city_nunique / province_in_city_count AS province_in_city_ratio,
    count(*) OVER same_province AS province_in_model_count,
    count(DISTINCT model) OVER same_province AS province_in_model_nunique,
    province_in_model_nunique / province_in_model_count AS province_in_model_ratio,
    count(*) OVER same_city AS city_in_age_count,
    count(DISTINCT age) OVER same_city AS city_in_age_nunique,
    city_in_age_nunique / city_in_age_count AS city_in_age_ratio,
    count(*) OVER same_city AS city_in_province_count,
    count(DISTINCT province) OVER same_city AS city_in_province_nunique,
    city_in_province_nunique / city_in_province_count AS city_in_province_ratio,
    count(*) OVER same_city AS city_in_city_count,
    count(DISTINCT city) OVER same_city AS city_in_city_nunique,
    city_in_city_nunique / city_in_city_count AS city_in_city_ratio,
    count(*) OVER same_city AS city_in_model_count,
    count(DISTINCT model) OVER same_city AS city_in_model_nunique,
    city_in_model_nunique / city_in_model_count AS city_in_model_ratio,
    count(*) OVER same_model AS model_in_age_count,
    count(DISTINCT age) OVER same_model AS model_in_age_nunique,
    model_in_age_nunique / model_in_age_count AS model_in_age_ratio,
    count(*) OVER same_model AS model_in_province_count,
    count(DISTINCT province) OVER same_model AS model_in_province_nunique,
    model_in_province_nunique / model_in_province_count AS model_in_province_ratio,
    count(*) OVER same_model AS model_in_city_count,
    count(DISTINCT city) OVER same_model AS model_in_city_nunique,
    model_in_city_nunique / model_in_city_count AS model_in_city_ratio,
    count(*) OVER same_model AS model_in_model_count,
    count(DISTINCT model) OVER same_model AS model_in_model_nunique,
    model_in_model_nunique / model_in_model_count AS model_in_model_ratio
FROM {{cleaned_categories}}
WINDOW
    same_age AS (PARTITION BY age),
    same_province AS (PARTITION BY province),
    same_city AS (PARTITION BY city),
    same_model AS (PARTITION BY model)
