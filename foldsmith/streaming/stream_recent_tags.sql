SELECT pid, list(tagid ORDER BY event_ms DESC, event_id DESC)[:10] AS recent_tags, max(event_ms) AS last_ms
FROM {{logged_events}}
WHERE tagid IS NOT NULL
GROUP BY pid
