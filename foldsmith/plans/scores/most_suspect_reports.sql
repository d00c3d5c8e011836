SELECT
    (row_number() OVER (ORDER BY round(score, 9) DESC, id))::INT AS suspect_rank,
    id, level_1, level_4, content, score
FROM hazard_reports JOIN {{pool_report_scores}} USING (id)
WHERE label IS NULL AND scorer = 'text'
QUALIFY suspect_rank <= 100
