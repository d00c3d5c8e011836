SELECT
    pid,
    count(*) AS time_count,
    count(DISTINCT event_ms) AS distinct_times,
    min(event_ms) AS time_min,
    max(event_ms) AS time_max,
    avg(event_ms) AS time_mean,
    var_samp(since_first) AS time_var
FROM (SELECT *, event_ms - min(event_ms) OVER (PARTITION BY pid) AS since_first FROM {{logged_events}})
GROUP BY pid
