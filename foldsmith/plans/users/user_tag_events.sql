SELECT
    pid, pos, listed.tagid, event_ms,
    CASE WHEN event_ms BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(event_ms) END AS event_time,
    max(event_ms) OVER (PARTITION BY pid) AS max_ms,
    max_ms - event_ms AS recency_ms,
    coalesce(label, -1) AS label,
    coalesce(COLUMNS(['gender', 'age', 'province', 'city', 'model', 'make'])::VARCHAR, '-1')
FROM {{listed_events}} AS listed JOIN user_profiles USING (pid)
