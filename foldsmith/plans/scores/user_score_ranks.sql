SELECT
    pid, split, score,
    rank() OVER (PARTITION BY split ORDER BY score) + (count(*) OVER (PARTITION BY split, score) - 1) / 2 AS score_rank,
    (score_rank > CASE split WHEN 'test' THEN size // 2 ELSE size / 2 END)::INT AS category_id
FROM (
    SELECT *, CASE WHEN label IS NULL THEN 'test' ELSE 'train' END AS split, count(*) OVER (PARTITION BY split) AS size
    FROM {{scored_users}}
)
