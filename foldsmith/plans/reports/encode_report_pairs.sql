WITH sides AS (
    SELECT id, unnest(['l4', 'ct']) AS side, unnest([standard_tokens, tokens]) AS words FROM {{tokenized_pairs}}
), numbers AS (
    SELECT id, side, generate_subscripts(vec, 1) AS place, unnest(vec)::DOUBLE AS number
    FROM (SELECT id, side, unnest(words) AS word FROM sides) JOIN word_vectors USING (word)
), vectors AS (
    SELECT
        id,
        coalesce(list(mean ORDER BY place) FILTER (side = 'l4'), [0::DOUBLE FOR n IN range(32)]) AS l4_vec,
        coalesce(list(mean ORDER BY place) FILTER (side = 'ct'), [0::DOUBLE FOR n IN range(32)]) AS ct_vec
    FROM hazard_reports LEFT JOIN (SELECT id, side, place, avg(number) AS mean FROM numbers GROUP BY ALL) USING (id)
    GROUP BY id
)
SELECT
    *,
    coalesce(
        list_dot_product(l4_vec, ct_vec)
            / nullif(sqrt(list_dot_product(l4_vec, l4_vec) * list_dot_product(ct_vec, ct_vec)), 0),
        0
    ) AS cos_sim
FROM vectors
