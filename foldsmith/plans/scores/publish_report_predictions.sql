SELECT id, score, coalesce(best_threshold, 0) AS threshold, (score >= threshold)::INT AS label
FROM {{pool_report_scores}} LEFT JOIN {{threshold_range_search}} USING (scorer)
WHERE scorer = 'text' AND id IN (SELECT id FROM hazard_reports WHERE label IS NULL)
