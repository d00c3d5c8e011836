SELECT
    split,
    count(tags) AS n_lists,
    count(*) - count(tags) AS n_unreadable,
    min(len(tags))::INT AS min_length,
    max(len(tags))::INT AS max_length
FROM {{parsed_users}}
GROUP BY split
