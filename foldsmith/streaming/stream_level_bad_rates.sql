SELECT
    level_no, category,
    count(*) AS n_reports,
    count(label) AS n_labelled,
    count(*) FILTER (label = 1) AS n_bad,
    avg(label) AS bad_rate
FROM (SELECT label, unnest([1, 2, 3]) AS level_no, unnest([level_1, level_2, level_3]) AS category FROM hazard_reports)
WHERE category IS NOT NULL
GROUP BY level_no, category
