WITH cells AS (
    SELECT pid, label, CASE WHEN label IS NOT NULL THEN (pid % 5 + 5) % 5 END::INT AS fold, column_name, category
    FROM {{cleaned_categories}} UNPIVOT (category FOR column_name IN (age, province, city, model))
), rates AS (
    SELECT column_name, category, left_out, avg(label) FILTER (fold <> left_out) AS rate
    FROM cells, range(5) AS folds(left_out)
    GROUP BY ALL
), applied AS (
    SELECT pid, label, fold, column_name, CASE WHEN count(rate) = count(*) THEN avg(rate) END AS rate
    FROM cells JOIN rates USING (column_name, category)
    WHERE fold IS NULL OR fold = left_out
    GROUP BY pid, label, fold, column_name
)
SELECT
    pid, label, fold,
    max(rate) FILTER (column_name = 'age') AS age_rate,
    max(rate) FILTER (column_name = 'province') AS province_rate,
    max(rate) FILTER (column_name = 'city') AS city_rate,
    max(rate) FILTER (column_name = 'model') AS model_rate
FROM applied
GROUP BY ALL
