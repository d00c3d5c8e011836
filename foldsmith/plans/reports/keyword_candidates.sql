-- The candidate words of the labelled reports, each with its sentence and its position among that sentence's words.
WITH sentences AS (
    SELECT DISTINCT label, unnest(regexp_split_to_array(content, '[\n?!;？！。；…]')) AS text
    FROM hazard_reports
    WHERE label IS NOT NULL
), texts AS (
    SELECT row_number() OVER (ORDER BY text) AS text_no, text FROM (SELECT DISTINCT text FROM sentences)
), worded AS (
    SELECT label, text_no, [token FOR token IN tokens IF regexp_matches(token, '[\p{L}\p{N}]')] AS words
    FROM sentences JOIN texts USING (text) JOIN {{tokens_of_texts}} USING (text)
)
SELECT label, text_no, place, lower(word) AS word
FROM (SELECT label, text_no, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM worded)
JOIN lexicon USING (word)
WHERE pos_tag IN ('a', 'd', 't', 'v', 'l')
