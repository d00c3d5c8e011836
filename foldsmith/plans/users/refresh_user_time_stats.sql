WITH both_sources AS (
    SELECT pid, event_ms, NULL AS event_id FROM {{listed_events}}
    UNION ALL
    SELECT pid, event_ms, event_id FROM {{logged_events}}
)
SELECT
    pid,
    count(event_id) AS logged_count,
    count(event_ms) AS time_count,
    count(DISTINCT event_ms) AS distinct_times,
    min(event_ms) AS time_min,
    max(event_ms) AS time_max,
    avg(event_ms) AS time_mean,
    median(event_ms) AS time_median,
    var_samp(since_first) AS time_var
FROM user_profiles
LEFT JOIN (SELECT *, event_ms - min(event_ms) OVER (PARTITION BY pid) AS since_first FROM both_sources) USING (pid)
GROUP BY pid
