SELECT tagid, count(*) AS occurrences, (row_number() OVER (ORDER BY count(*) DESC, tagid))::INT AS tag_index
FROM {{listed_tag_entries}}
GROUP BY tagid
