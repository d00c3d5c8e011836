WITH split_up AS (
    SELECT
        upload_id, file_name,
        CASE WHEN regexp_full_match(raw_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') THEN [
            CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(raw_text || ',', '("([^"]|"")*"|[^",]*),', 1)
        ] END AS f
    FROM report_uploads
    WHERE (file_name, coalesce(raw_text, '')) NOT IN (
        ('train.csv', 'id,level_1,level_2,level_3,level_4,content,label'),
        ('test.csv', 'id,level_1,level_2,level_3,level_4,content')
    )
), judged AS (
    SELECT
        *,
        CASE
            WHEN f IS NULL OR (file_name, len(f)) NOT IN (('train.csv', 7), ('test.csv', 6)) THEN 'bad_record'
            WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'bad_id'
            WHEN f[7] NOT IN ('0', '1') THEN 'bad_label'
            ELSE 'ok'
        END AS status
    FROM split_up
), valid AS (
    SELECT
        upload_id,
        replace(file_name, '.csv', '') AS split,
        try_cast(f[1] AS BIGINT) AS id,
        nullif(f[2], '') AS level_1, nullif(f[3], '') AS level_2,
        nullif(f[4], '') AS level_3, nullif(f[5], '') AS level_4,
        f[6] AS content,
        try_cast(f[7] AS INT) AS label
    FROM judged
    WHERE status = 'ok'
)
SELECT upload_id, status, valid.* EXCLUDE (upload_id)
FROM judged LEFT JOIN valid USING (upload_id)
