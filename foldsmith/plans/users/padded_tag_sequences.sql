WITH kept AS (
    SELECT pid, list(tag_index ORDER BY pos) AS indexes
    FROM {{listed_tag_entries}} JOIN {{tag_vocabulary}} USING (tagid)
    WHERE tag_index < 230637
    GROUP BY pid
)
SELECT
    pid,
    coalesce(len(indexes), 0)::INT AS kept_length,
    list_concat([0 FOR place IN range(128)], indexes)[-128:] AS tag_indexes
FROM user_profiles LEFT JOIN kept USING (pid)
