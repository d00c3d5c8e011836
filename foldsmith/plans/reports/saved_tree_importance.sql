WITH counts AS (
    SELECT feature, fold, count(node_no)::INT AS splits
    FROM (SELECT DISTINCT feature FROM saved_trees WHERE feature IS NOT NULL)
    CROSS JOIN (SELECT DISTINCT fold FROM saved_trees)
    LEFT JOIN saved_trees USING (feature, fold)
    GROUP BY feature, fold
)
SELECT
    feature,
    list(splits ORDER BY fold) AS fold_splits,
    avg(splits) AS importance,
    (row_number() OVER (ORDER BY avg(splits) DESC, feature))::INT AS importance_rank
FROM counts
GROUP BY feature
