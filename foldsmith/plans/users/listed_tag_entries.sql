-- One row per entry of a user's tag list.
SELECT pid, generate_subscripts(tags, 1) - 1 AS pos, unnest(tags) AS tagid
FROM {{parsed_users}}
