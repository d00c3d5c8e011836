WITH visits AS MATERIALIZED (
    SELECT id, fold, tree_no, node_no, output, avg(output) OVER (PARTITION BY fold, tree_no, node_no) AS mean
    FROM {{saved_tree_walks}} JOIN {{saved_tree_outputs}} USING (id, fold, tree_no)
), credits AS (
    SELECT id, feature, lead(mean) OVER (PARTITION BY id, fold, tree_no ORDER BY node_no) - mean AS credit
    FROM visits LEFT JOIN saved_trees USING (fold, tree_no, node_no)
), features AS (
    SELECT * FROM unnest([
        'content_in_level4', 'content_level4_sublen', 'level4_strlen', 'content_strlen', 'level4_sent_num',
        'content_sent_num', 'level4_content_sent_sub', 'same_word', 'different_word', 'same_word_level4',
        'same_word_content', 'jaccard'
    ]) WITH ORDINALITY AS listed(feature, place)
), roots AS (
    SELECT id, count(DISTINCT fold) AS models, sum(mean) / models AS base, sum(output) / models AS margin
    FROM visits WHERE node_no = 1 GROUP BY id
)
SELECT id, base, list(credit / models ORDER BY place) AS contributions, margin
FROM (
    SELECT id, base, margin, models, place, coalesce(sum(credit), 0) AS credit
    FROM roots CROSS JOIN features LEFT JOIN credits USING (id, feature) GROUP BY ALL
)
GROUP BY id, base, margin
