SELECT id, list(chance ORDER BY fold) AS fold_scores, avg(chance) AS score, (score >= 0.5)::INT AS predicted
FROM (SELECT id, fold, 1 / (1 + exp(-sum(output))) AS chance FROM {{saved_tree_outputs}} GROUP BY id, fold)
GROUP BY id
