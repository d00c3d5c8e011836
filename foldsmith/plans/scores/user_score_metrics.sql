WITH labelled AS (
    SELECT * FROM {{scored_users}} WHERE label IS NOT NULL
)
SELECT
    count(*) FILTER (label = 1 AND score >= 0.5) AS tp,
    count(*) FILTER (label = 0 AND score >= 0.5) AS fp,
    count(*) FILTER (label = 1 AND score < 0.5) AS fn,
    count(*) FILTER (label = 0 AND score < 0.5) AS tn,
    tp / greatest(tp + fp, 1) AS "precision",
    tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
    (tp + tn) / greatest(count(*), 1) AS accuracy,
    (fp + fn) / greatest(count(*), 1) AS error_rate,
    (
        SELECT avg((sign(buyer.score - other.score) + 1) / 2)
        FROM labelled AS buyer, labelled AS other
        WHERE buyer.label = 1 AND other.label = 0
    ) AS auc
FROM labelled
