WITH lists AS (
    SELECT
        coalesce(list(word ORDER BY slot) FILTER (list_name = 'bad'), []) AS bad,
        coalesce(list(word) FILTER (list_name = 'good'), []) AS good
    FROM keyword_lists
)
SELECT
    id,
    [(instr(coalesce(content, ''), word) - 1)::INT FOR word IN bad] AS bad_word_positions,
    len(list_intersect(words, good))::INT AS good_word_count
FROM hazard_reports JOIN {{report_content_words}} USING (id), lists
