SELECT *, max(event_ms) OVER (PARTITION BY pid) AS max_ms, max_ms - event_ms AS recency_ms
FROM {{logged_events}}
