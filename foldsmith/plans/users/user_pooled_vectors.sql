SELECT
    pid, known_tags,
    vec[1] AS tag_emb_0, vec[2] AS tag_emb_1, vec[3] AS tag_emb_2, vec[4] AS tag_emb_3,
    vec[5] AS tag_emb_4, vec[6] AS tag_emb_5, vec[7] AS tag_emb_6, vec[8] AS tag_emb_7,
    vec[9] AS tag_emb_8, vec[10] AS tag_emb_9, vec[11] AS tag_emb_10, vec[12] AS tag_emb_11,
    vec[13] AS tag_emb_12, vec[14] AS tag_emb_13, vec[15] AS tag_emb_14, vec[16] AS tag_emb_15,
    vec[17] AS tag_emb_16, vec[18] AS tag_emb_17, vec[19] AS tag_emb_18, vec[20] AS tag_emb_19,
    vec[21] AS tag_emb_20, vec[22] AS tag_emb_21, vec[23] AS tag_emb_22, vec[24] AS tag_emb_23
FROM {{mean_tag_vectors}}
