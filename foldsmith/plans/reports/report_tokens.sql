SELECT
    id, tokens,
    len(tokens)::INT AS token_count,
    coalesce(array_to_string(tokens, ' '), '') AS content_seg,
    len(string_split(content_seg, ' '))::INT AS content_word_cnt
FROM {{tokenized_pairs}}
