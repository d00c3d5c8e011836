WITH listed AS (
    SELECT pid, string_agg(tagid, ' ' ORDER BY pos) AS words FROM {{listed_tag_entries}} GROUP BY pid
), timed AS (
    SELECT pid, string_agg(tagid, ' ' ORDER BY event_ms, pos) AS words FROM {{listed_events}} GROUP BY pid
)
SELECT pid, coalesce(listed.words, '') AS tagid, coalesce(timed.words, '') AS new_tagid, label
FROM user_profiles LEFT JOIN listed USING (pid) LEFT JOIN timed USING (pid)
