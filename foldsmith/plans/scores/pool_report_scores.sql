SELECT id, scorer, count(*)::INT AS n_folds, sum(n_outputs)::BIGINT AS n_outputs, avg(score) AS score
FROM (
    SELECT id, scorer, fold, count(*) AS n_outputs, avg(logit) AS score
    FROM (SELECT DISTINCT * FROM report_scores WHERE isfinite(logit))
    GROUP BY id, scorer, fold
)
GROUP BY id, scorer
