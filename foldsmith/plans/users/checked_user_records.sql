-- Each delivered user record with its status and, if it is valid, its values. The lists stay text.
WITH split_up AS (
    SELECT
        upload_id, file_name,
        CASE WHEN regexp_full_match(raw_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') THEN [
            nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(raw_text || ',', '("([^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM user_uploads
), aligned AS (
    SELECT
        upload_id,
        CASE file_name WHEN 'train.txt' THEN 'train' ELSE 'test' END AS split,
        CASE
            WHEN file_name = 'train.txt' AND len(fields) = 10 THEN fields
            WHEN file_name = 'apply_new.txt' AND len(fields) = 9 THEN [fields[1], NULL] || fields[2:]
        END AS f
    FROM split_up
), judged AS (
    SELECT
        *,
        CASE
            WHEN f IS NULL THEN 'bad_record'
            WHEN NOT regexp_full_match(coalesce(f[1], ''), '[0-9]{1,18}') THEN 'bad_id'
            WHEN split = 'train' AND coalesce(f[2], '') NOT IN ('0', '1') THEN 'bad_label'
            WHEN NOT (regexp_full_match(f[3], '[0-9]+(\.0)?') AND regexp_full_match(f[4], '[0-9]+(\.0)?'))
                THEN 'bad_code'
            ELSE 'ok'
        END AS status
    FROM aligned
), valid AS (
    SELECT
        upload_id, split,
        try_cast(f[1] AS BIGINT) AS pid, try_cast(f[2] AS INT) AS label,
        try_cast(f[3] AS DOUBLE) AS gender, try_cast(f[4] AS DOUBLE) AS age,
        f[5] AS tagid, f[6] AS tagtime, f[7] AS province, f[8] AS city, f[9] AS model, f[10] AS make
    FROM judged
    WHERE status = 'ok'
)
SELECT upload_id, status, valid.* EXCLUDE (upload_id)
FROM judged LEFT JOIN valid USING (upload_id)
