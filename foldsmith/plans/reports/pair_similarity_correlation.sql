WITH ranked AS (
    SELECT
        label, similarity,
        rank() OVER (ORDER BY label) + (count(*) OVER (PARTITION BY label) - 1) / 2 AS label_rank,
        rank() OVER (ORDER BY similarity) + (count(*) OVER (PARTITION BY similarity) - 1) / 2 AS similarity_rank
    FROM (SELECT id, round(cos_sim, 9) AS similarity FROM {{encode_report_pairs}}) JOIN hazard_reports USING (id)
    WHERE label IS NOT NULL
)
SELECT
    count(*) AS n_reports,
    CASE WHEN least(count(DISTINCT label), count(DISTINCT similarity)) > 1 THEN corr(similarity, label) END AS pearson,
    CASE WHEN pearson IS NOT NULL THEN corr(similarity_rank, label_rank) END AS spearman
FROM ranked
