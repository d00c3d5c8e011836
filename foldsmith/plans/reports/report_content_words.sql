WITH kept AS (
    SELECT id, list(word ORDER BY place) AS words
    FROM (SELECT id, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS word FROM {{tokenized_pairs}})
    JOIN lexicon USING (word)
    JOIN {{report_copy_match}} USING (id)
    WHERE pos_tag IN ('v', 'd', 'a') AND regexp_matches(word, '\p{L}') AND NOT contains(common_text, word)
    GROUP BY id
)
SELECT id, coalesce(words, []) AS words
FROM hazard_reports LEFT JOIN kept USING (id)
