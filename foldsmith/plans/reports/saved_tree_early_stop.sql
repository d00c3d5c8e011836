-- The search stops at the first record AUC that none of the next ten trees beats.
WITH margins AS (
    SELECT fold, tree_no, label, sum(output) OVER (PARTITION BY id, fold ORDER BY tree_no) AS margin
    FROM {{saved_tree_outputs}}
    WHERE label IS NOT NULL
), ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY fold, tree_no ORDER BY margin)
            + (count(*) OVER (PARTITION BY fold, tree_no, margin) - 1) / 2 AS margin_rank
    FROM margins
), curve AS (
    SELECT
        fold, tree_no,
        (sum(label * margin_rank) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS auc
    FROM (SELECT DISTINCT fold, tree_no FROM saved_trees) LEFT JOIN ranked USING (fold, tree_no)
    GROUP BY fold, tree_no
), unbeaten AS (
    SELECT
        *,
        auc = max(auc)
            OVER (PARTITION BY fold ORDER BY tree_no ROWS BETWEEN UNBOUNDED PRECEDING AND 10 FOLLOWING) AS holds
    FROM curve
)
SELECT fold, tree_no, auc, min(tree_no) FILTER (holds) OVER (PARTITION BY fold) AS best_tree_no
FROM unbeaten
