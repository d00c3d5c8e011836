-- The delivered records take the place of the user table, so that their lists are parsed by the same rule.
WITH user_profiles AS (SELECT * RENAME (split AS delivered_split) FROM {{checked_user_records}})
SELECT upload_id, status, delivered_split AS split, pid, label, gender, age, tags, times, province, city, model, make
FROM {{parsed_users}}
