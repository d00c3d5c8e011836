SELECT id, label, class_size, max(class_size) OVER () / class_size AS weight
FROM (SELECT id, label, count(*) OVER (PARTITION BY label) AS class_size FROM hazard_reports WHERE label IS NOT NULL)
