SELECT label, word, count(*) AS occurrences
FROM (SELECT id, unnest(words) AS word FROM {{report_content_words}}) JOIN hazard_reports USING (id)
WHERE label IS NOT NULL
GROUP BY ALL
