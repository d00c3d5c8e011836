SELECT tag_index, tagid, vec IS NOT NULL AS has_vector, coalesce(vec, [0::FLOAT FOR place IN range(24)]) AS vec
FROM (SELECT tag_index, tagid FROM {{tag_vocabulary}} UNION ALL SELECT 0, NULL)
LEFT JOIN tag_vectors USING (tagid)
