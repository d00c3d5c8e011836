SELECT pid, label, gender, age, tagid, tagtime, province, city, model, make, upload_id
FROM (SELECT * FROM user_profiles UNION ALL BY NAME SELECT * FROM {{checked_user_records}} WHERE status = 'ok')
QUALIFY row_number() OVER (PARTITION BY pid ORDER BY upload_id DESC NULLS LAST) = 1
