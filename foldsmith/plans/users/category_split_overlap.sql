SELECT
    column_name, category,
    count(label) AS train_users,
    count(*) - count(label) AS test_users,
    CASE WHEN test_users = 0 THEN 'train_only' WHEN train_users = 0 THEN 'test_only' ELSE 'shared' END AS status
FROM user_profiles UNPIVOT (category FOR column_name IN (province, city, model, make))
GROUP BY column_name, category
