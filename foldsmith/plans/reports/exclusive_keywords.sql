WITH top_words AS {{textrank_keywords}}
SELECT label, word, (row_number() OVER (PARTITION BY label ORDER BY word_rank) - 1)::INT AS slot, weight
FROM top_words AS own
WHERE word NOT IN (SELECT word FROM top_words WHERE label <> own.label)
