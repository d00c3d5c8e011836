WITH lists AS (
    SELECT
        coalesce(list(word ORDER BY slot) FILTER (label = 0), []) AS words_0,
        coalesce(list(word ORDER BY slot) FILTER (label = 1), []) AS words_1
    FROM {{exclusive_keywords}}
)
SELECT
    id,
    [contains(coalesce(content, ''), word)::INT FOR word IN words_0] AS flags_0,
    [contains(coalesce(content, ''), word)::INT FOR word IN words_1] AS flags_1,
    coalesce(list_sum(flags_0), 0)::INT AS content_0_cnt,
    coalesce(list_sum(flags_1), 0)::INT AS content_1_cnt
FROM hazard_reports, lists
