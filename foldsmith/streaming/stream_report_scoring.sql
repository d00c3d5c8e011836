-- The valid records take the place of the report table, each under its upload_id.
WITH records AS (
    SELECT * FROM {{load_report_files}} WHERE status = 'ok'
), hazard_reports AS (
    SELECT upload_id AS id, level_4, content, label FROM records
)
SELECT upload_id, records.id, score, predicted
FROM records JOIN {{saved_tree_scores}} AS scores ON scores.id = upload_id
