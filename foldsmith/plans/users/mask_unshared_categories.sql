SELECT
    pid, label,
    coalesce(if(count(DISTINCT label IS NULL) OVER (PARTITION BY province) = 2, province, NULL), '-1') AS province,
    coalesce(if(count(DISTINCT label IS NULL) OVER (PARTITION BY city) = 2, city, NULL), '-1') AS city,
    coalesce(if(count(DISTINCT label IS NULL) OVER (PARTITION BY model) = 2, model, NULL), '-1') AS model,
    coalesce(if(count(DISTINCT label IS NULL) OVER (PARTITION BY make) = 2, make, NULL), '-1') AS make
FROM user_profiles
