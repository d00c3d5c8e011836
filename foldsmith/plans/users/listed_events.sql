-- One row per position that has both a tag and a time.
SELECT *
FROM (
    SELECT pid, (generate_subscripts(tags, 1) - 1)::INT AS pos, unnest(tags) AS tagid, unnest(times) AS event_ms
    FROM {{parsed_users}}
)
WHERE tagid IS NOT NULL AND event_ms IS NOT NULL
