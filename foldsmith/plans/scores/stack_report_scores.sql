WITH pooled AS {{pool_report_scores}}
SELECT id, label, text_score, pair_score
FROM hazard_reports
JOIN (SELECT id, score AS text_score FROM pooled WHERE scorer = 'text') USING (id)
JOIN (SELECT id, score AS pair_score FROM pooled WHERE scorer = 'pair') USING (id)
