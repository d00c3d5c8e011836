-- Plain power iteration. After 180 steps, the error is below 0.85 ^ 180, or 2e-13.
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT label, unnest([word_a, word_b]) AS word, unnest([word_b, word_a]) AS neighbour
    FROM {{word_cooccurrence_edges}}
), vertices AS MATERIALIZED (
    SELECT label, word, count(neighbour) AS degree, count(*) OVER (PARTITION BY label) AS n
    FROM (SELECT DISTINCT label, word FROM {{keyword_candidates}}) LEFT JOIN edges USING (label, word)
    GROUP BY label, word
), ranks AS (
    SELECT 0 AS step, *, 1 / n AS weight FROM vertices
    UNION ALL
    SELECT step + 1, label, word, degree, n, 0.15 / n + 0.85 * (coalesce(inflow, 0) + coalesce(stranded, 0) / n)
    FROM ranks
    LEFT JOIN (
        SELECT label, neighbour AS word, sum(weight / degree) AS inflow
        FROM ranks JOIN edges USING (label, word)
        GROUP BY label, neighbour
    ) USING (label, word)
    LEFT JOIN (SELECT label, sum(weight) AS stranded FROM ranks WHERE degree = 0 GROUP BY label) USING (label)
    WHERE step < 180
)
SELECT
    label, word,
    (row_number() OVER (PARTITION BY label ORDER BY round(weight, 9) DESC, word))::INT AS word_rank,
    weight
FROM ranks
WHERE step = 180
QUALIFY word_rank <= 100
