WITH cells AS (
    SELECT CASE WHEN label IS NULL THEN 'test' ELSE 'train' END AS split, cell.*
    FROM user_profiles, LATERAL (VALUES
        ('pid', 'bigint', pid::VARCHAR), ('label', 'int', label::VARCHAR),
        ('gender', 'double', gender::VARCHAR), ('age', 'double', age::VARCHAR),
        ('tagid', 'string', tagid), ('tagtime', 'string', tagtime),
        ('province', 'string', province), ('city', 'string', city),
        ('model', 'string', model), ('make', 'string', make)
    ) AS cell(column_name, data_type, value)
)
SELECT
    split, column_name, data_type,
    count(*) AS n_rows,
    count(value) AS n_filled,
    count(DISTINCT value) + max((value IS NULL)::INT) AS n_distinct
FROM cells
GROUP BY ALL
