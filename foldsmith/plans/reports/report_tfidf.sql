WITH counts AS (
    SELECT id, lower(token) AS term, count(*)::INT AS tf
    FROM (SELECT id, unnest(tokens) AS token FROM {{tokenized_pairs}})
    WHERE regexp_matches(token, '[\p{L}\p{N}]')
    GROUP BY ALL
), vocabulary AS (
    SELECT term, ln((1 + (SELECT count(*) FROM hazard_reports)) / (1 + count(*))) + 1 AS idf
    FROM counts
    GROUP BY term
    ORDER BY sum(tf) DESC, term
    LIMIT 10000
)
SELECT id, term, tf, idf, tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY id)) AS weight
FROM counts JOIN vocabulary USING (term)
