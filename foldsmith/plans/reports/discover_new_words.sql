WITH runs AS MATERIALIZED (
    SELECT unnest(regexp_extract_all(text, '[\x{4E00}-\x{9FA5}]+')) AS run
    FROM (SELECT content AS text FROM hazard_reports UNION SELECT level_4 FROM hazard_reports)
), places AS MATERIALIZED (
    SELECT *, row_number() OVER ()::VARCHAR AS own FROM (SELECT run, unnest(range(1, length(run) + 1)) AS pos FROM runs)
), strings AS MATERIALIZED (
    SELECT substr(run, pos, size) AS word,
           CASE WHEN pos > 1 THEN run[pos - 1] ELSE own END AS before,
           CASE WHEN pos + size <= length(run) THEN run[pos + size] ELSE own END AS after
    FROM places, range(1, 5) sizes(size) WHERE pos + size - 1 <= length(run)
), counts AS MATERIALIZED (
    SELECT word, count(*) AS occurrences,
           entropy(before) * ln(2) AS left_entropy, entropy(after) * ln(2) AS right_entropy
    FROM strings GROUP BY word
)
SELECT whole.word, whole.occurrences,
       min(ln((SELECT count(*) FROM places) * whole.occurrences / (head.occurrences * tail.occurrences))) AS cohesion,
       whole.left_entropy, whole.right_entropy, whole.word NOT IN (SELECT word FROM lexicon) AS is_new
FROM (SELECT *, unnest(range(1, length(word))) AS cut FROM counts WHERE occurrences >= 5) whole
JOIN counts head ON head.word = left(whole.word, cut) JOIN counts tail ON tail.word = substr(whole.word, cut + 1)
WHERE whole.left_entropy >= 1 AND whole.right_entropy >= 1
GROUP BY whole.word, whole.occurrences, whole.left_entropy, whole.right_entropy HAVING cohesion >= 5
