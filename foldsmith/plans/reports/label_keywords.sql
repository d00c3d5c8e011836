WITH counts AS {{word_counts_by_label}},
bad AS (
    SELECT word, occurrences FROM counts WHERE label = 1 ORDER BY occurrences DESC, word LIMIT 30
), common AS (
    SELECT word, sum(occurrences)::BIGINT AS total FROM counts GROUP BY word ORDER BY total DESC, word LIMIT 130
), listed AS (
    SELECT 'bad' AS list_name, * FROM bad
    UNION ALL
    SELECT 'good', * FROM common WHERE word NOT IN (SELECT word FROM bad)
)
SELECT
    list_name,
    (row_number() OVER (PARTITION BY list_name ORDER BY occurrences DESC, word) - 1)::INT AS slot,
    word, occurrences
FROM listed
