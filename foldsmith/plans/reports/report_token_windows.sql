SELECT id, (start // 102)::INT AS window_no, start::INT AS start_token, tokens[start + 1:start + 128] AS tokens
FROM (
    SELECT id, tokens, unnest(CASE WHEN len(tokens) <= 128 THEN [0] ELSE range(0, len(tokens), 102) END) AS start
    FROM {{tokenized_pairs}}
)
