SELECT row_no, report_id, score_id, pair_score, coalesce(report_id = score_id, false) AS aligned
FROM (SELECT row_number() OVER (ORDER BY id) - 1 AS row_no, id AS report_id FROM hazard_reports)
FULL JOIN (
    SELECT row_number() OVER (ORDER BY id) - 1 AS row_no, id AS score_id, score AS pair_score
    FROM {{pool_report_scores}}
    WHERE scorer = 'pair'
) USING (row_no)
