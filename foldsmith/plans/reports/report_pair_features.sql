SELECT
    id, content_in_level4,
    common_length AS content_level4_sublen,
    length(standard)::INT AS level4_strlen,
    length(content)::INT AS content_strlen,
    len([piece FOR piece IN regexp_split_to_array(standard, '[,，;；.。]') IF length(piece) > 2])::INT AS level4_sent_num,
    len([piece FOR piece IN regexp_split_to_array(content, '[,，;；.。]') IF length(piece) > 2])::INT AS content_sent_num,
    level4_sent_num - content_sent_num AS level4_content_sent_sub,
    len(list_intersect(tokens, standard_tokens))::INT AS same_word,
    len([token FOR token IN list_distinct(tokens) IF NOT list_contains(standard_tokens, token)])::INT AS different_word,
    same_word / greatest(list_unique(standard_tokens), 1) AS same_word_level4,
    same_word / greatest(list_unique(tokens), 1) AS same_word_content,
    same_word / greatest(list_unique(tokens || standard_tokens), 1) AS jaccard
FROM {{tokenized_pairs}} JOIN {{report_copy_match}} USING (id)
