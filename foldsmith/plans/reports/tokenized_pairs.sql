-- The reports with null texts as '', and the tokens of both texts.
WITH reports AS (
    SELECT id, label, coalesce(level_4, '') AS standard, coalesce(content, '') AS content FROM hazard_reports
), texts AS (
    SELECT row_number() OVER (ORDER BY text) AS text_no, text
    FROM (SELECT standard AS text FROM reports UNION SELECT content FROM reports)
), cut AS {{tokens_of_texts}}
SELECT reports.*, of_content.tokens, of_standard.tokens AS standard_tokens
FROM reports
JOIN cut AS of_content ON of_content.text = content
JOIN cut AS of_standard ON of_standard.text = standard
