-- A common passage is an unbroken run of equal characters at one offset between the two cleaned texts.
WITH cleaned AS (
    SELECT
        id,
        length(coalesce(level_4, '')) AS s,
        length(coalesce(content, '')) AS c,
        regexp_replace(coalesce(level_4, ''), '[^一-龥]', '', 'g') AS standard,
        regexp_replace(coalesce(content, ''), '[^一-龥]', '', 'g') AS report,
        CASE WHEN length(report) <= length(standard) THEN report ELSE standard END AS shorter,
        CASE WHEN length(report) <= length(standard) THEN standard ELSE report END AS longer
    FROM hazard_reports
), equal_characters AS (
    SELECT id, i, i - j AS shift, i - row_number() OVER (PARTITION BY id, i - j ORDER BY i) AS run
    FROM (SELECT id, unnest(range(length(shorter))) AS i, unnest(string_split(shorter, '')) AS letter FROM cleaned)
    JOIN (SELECT id, unnest(range(length(longer))) AS j, unnest(string_split(longer, '')) AS letter FROM cleaned)
    USING (id, letter)
    WHERE letter <> ''
), longest AS (
    SELECT id, min(i) AS start, count(*) AS size
    FROM equal_characters
    GROUP BY id, shift, run
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY size DESC, start) = 1
)
SELECT
    id,
    coalesce(substr(shorter, start + 1, size), '') AS common_text,
    length(common_text)::INT AS common_length,
    contains(standard, report)::INT AS content_in_level4,
    (s - c)::INT AS length_diff,
    s / nullif(c, 0) AS length_ratio,
    common_length / nullif(s, 0) AS common_over_level4,
    common_length / nullif(c, 0) AS common_over_content
FROM cleaned LEFT JOIN longest USING (id)
