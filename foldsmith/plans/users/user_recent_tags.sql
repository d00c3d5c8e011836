WITH histories AS (
    SELECT pid, list(tagid ORDER BY event_ms DESC, pos DESC) AS latest FROM {{listed_events}} GROUP BY pid
)
SELECT
    pid,
    coalesce(latest[1], -1) AS recent_tag_1,
    coalesce(latest[2], latest[-1], -1) AS recent_tag_2,
    coalesce(latest[3], latest[-1], -1) AS recent_tag_3,
    coalesce(latest[4], latest[-1], -1) AS recent_tag_4,
    coalesce(latest[5], latest[-1], -1) AS recent_tag_5,
    coalesce(latest[6], latest[-1], -1) AS recent_tag_6,
    coalesce(latest[7], latest[-1], -1) AS recent_tag_7,
    coalesce(latest[8], latest[-1], -1) AS recent_tag_8,
    coalesce(latest[9], latest[-1], -1) AS recent_tag_9,
    coalesce(latest[10], latest[-1], -1) AS recent_tag_10
FROM user_profiles LEFT JOIN histories USING (pid)
