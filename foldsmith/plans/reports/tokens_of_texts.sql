-- The tokens of each distinct text in `texts`, which the enclosing statement defines.
WITH places AS (
    SELECT text_no, generate_subscripts(characters, 1) AS place, unnest(characters) AS letter
    FROM (SELECT text_no, string_split(text, '') AS characters FROM texts WHERE text <> '')
), lookaheads AS (
    SELECT
        text_no, place,
        string_agg(letter, '') OVER (
            PARTITION BY text_no ORDER BY place
            ROWS BETWEEN CURRENT ROW AND (SELECT coalesce(max(length(word)), 0) FROM lexicon) FOLLOWING
        ) AS ahead,
        coalesce(
            min(place) FILTER (NOT regexp_matches(letter, '[A-Za-z0-9]'))
                OVER (PARTITION BY text_no ORDER BY place DESC),
            max(place) OVER (PARTITION BY text_no) + 1
        ) - place AS ascii_run
    FROM places
), longest_words AS (
    SELECT text_no, place, max(length(word)) AS word_length
    FROM (SELECT text_no, place, left(ahead, unnest(range(length(ahead))) + 1) AS word FROM lookaheads)
    JOIN lexicon USING (word)
    GROUP BY ALL
), strides AS (
    SELECT text_no, list(coalesce(word_length, greatest(ascii_run, 1)) ORDER BY place) AS strides
    FROM lookaheads LEFT JOIN longest_words USING (text_no, place)
    GROUP BY text_no
), walks AS (
    SELECT
        text_no,
        list_reduce(
            list_transform(strides, lambda stride, place: [place, place + stride]),
            lambda starts, jump: CASE WHEN starts[-1] = jump[1] THEN list_append(starts, jump[2]) ELSE starts END
        ) AS starts
    FROM strides
)
SELECT text, coalesce([text[starts[n]:starts[n + 1] - 1] FOR n IN range(1, len(starts))], []) AS tokens
FROM texts LEFT JOIN walks USING (text_no)
