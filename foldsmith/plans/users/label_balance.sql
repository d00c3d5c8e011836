SELECT
    'users' AS dataset,
    count(label) AS n_labelled,
    count(*) - count(label) AS n_unlabelled,
    count(*) FILTER (label = 1) AS n_positive,
    avg(label) AS positive_rate
FROM user_profiles
UNION ALL
SELECT 'reports', count(label), count(*) - count(label), count(*) FILTER (label = 1), avg(label)
FROM hazard_reports
