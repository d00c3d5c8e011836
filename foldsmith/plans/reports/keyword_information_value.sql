WITH sizes AS (
    SELECT count(*) FILTER (label = 1) AS all_bad, count(*) FILTER (label = 0) AS all_good FROM hazard_reports
), cells AS (
    SELECT
        list_name, slot, word,
        contains(coalesce(content, ''), word) AS flag,
        count(*) FILTER (label = 1) AS bad,
        count(*) FILTER (label = 0) AS good
    FROM keyword_lists LEFT JOIN (SELECT * FROM hazard_reports WHERE label IS NOT NULL) ON true
    GROUP BY ALL
), shares AS (
    SELECT *, greatest(bad, 1) / nullif(all_bad, 0) AS p, greatest(good, 1) / nullif(all_good, 0) AS q FROM cells, sizes
)
SELECT
    list_name, slot, word,
    sum(bad * flag::INT)::BIGINT AS bad_hits,
    sum(good * flag::INT)::BIGINT AS good_hits,
    sum((p - q) * ln(p / q)) AS iv,
    coalesce(iv > 0.02, false) AS selected
FROM shares
GROUP BY list_name, slot, word
