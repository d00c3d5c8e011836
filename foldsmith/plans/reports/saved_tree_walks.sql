-- Every node that each report reaches in each saved tree; the last one may be missing or faulty.
WITH RECURSIVE report_values AS MATERIALIZED (
    UNPIVOT (SELECT id, COLUMNS(* EXCLUDE (id))::DOUBLE FROM {{report_pair_features}})
    ON COLUMNS(* EXCLUDE (id)) INTO NAME feature VALUE value
), walks AS (
    SELECT id, label, fold, tree_no, 1::BIGINT AS node_no
    FROM hazard_reports, (SELECT DISTINCT fold, tree_no FROM saved_trees)
    UNION ALL
    SELECT id, label, fold, tree_no, 2 * walks.node_no + (value > threshold)::INT
    FROM walks JOIN saved_trees USING (fold, tree_no, node_no) JOIN report_values USING (id, feature)
    WHERE threshold IS NOT NULL
)
SELECT * FROM walks
