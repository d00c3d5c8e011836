WITH lengths AS (
    SELECT split, len(tags) AS length FROM {{parsed_users}} WHERE tags IS NOT NULL
), spans AS (
    SELECT
        split,
        stddev_samp(length) * pow(count(*), -0.2) AS bandwidth,
        min(length) - 3 * bandwidth AS low,
        max(length) + 3 * bandwidth AS high
    FROM lengths
    GROUP BY split
    HAVING min(length) < max(length)
), points AS (
    SELECT split, point_no::INT AS point_no, bandwidth, low + point_no * (high - low) / 199 AS x
    FROM spans, range(200) AS numbers(point_no)
), densities AS (
    SELECT points.*, avg(exp(-0.5 * pow((x - length) / bandwidth, 2)) / (bandwidth * sqrt(2 * pi()))) AS density
    FROM points JOIN lengths USING (split)
    GROUP BY ALL
)
SELECT * REPLACE (CASE WHEN density < 1e-15 THEN 0 ELSE density END AS density)
FROM densities
