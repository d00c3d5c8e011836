WITH users AS (
    SELECT pid, label FROM user_profiles WHERE label IS NOT NULL
), needed AS (
    SELECT greatest(5, count(*) / 100) AS holders FROM users
), entries AS MATERIALIZED (
    SELECT pid, pos, tagid FROM {{listed_tag_entries}} JOIN users USING (pid)
    QUALIFY count(DISTINCT pid) OVER (PARTITION BY tagid) >= (FROM needed)
), singles AS MATERIALIZED (
    SELECT pid, tagid::VARCHAR AS pattern, 1 AS n_tags, min(pos) AS ends_at FROM entries GROUP BY ALL
), pairs AS MATERIALIZED (
    SELECT * FROM (
        SELECT pid, singles.pattern || ' ' || tagid AS pattern, 2 AS n_tags, min(pos) AS ends_at
        FROM singles JOIN entries USING (pid) WHERE pos > singles.ends_at GROUP BY ALL
    ) QUALIFY count(*) OVER (PARTITION BY pattern) >= (FROM needed)
), triples AS (
    SELECT pid, pairs.pattern || ' ' || tagid AS pattern, 3 AS n_tags, min(pos) AS ends_at
    FROM pairs JOIN entries USING (pid) WHERE pos > pairs.ends_at GROUP BY ALL
)
SELECT pattern, n_tags, count(*) AS n_users, count(*) FILTER (label = 1) AS n_buyers, n_buyers / n_users AS buy_rate
FROM (FROM singles UNION ALL FROM pairs UNION ALL FROM triples) JOIN users USING (pid)
GROUP BY pattern, n_tags HAVING n_users >= (FROM needed)
