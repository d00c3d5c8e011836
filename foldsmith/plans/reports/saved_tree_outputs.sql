-- What each saved tree gives each report; 0 where the walk breaks off.
SELECT id, label, fold, tree_no, coalesce(sum(leaf_value) FILTER (feature IS NULL), 0) AS output
FROM {{saved_tree_walks}} LEFT JOIN saved_trees USING (fold, tree_no, node_no)
GROUP BY ALL
