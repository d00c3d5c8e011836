-- Each user's number of tags with a vector, and the mean of those vectors.
WITH numbers AS (
    SELECT pid, generate_subscripts(vec, 1) AS place, unnest(vec)::DOUBLE AS number
    FROM {{listed_tag_entries}} JOIN tag_vectors USING (tagid)
), means AS (
    SELECT pid, max(known) AS known, list(mean ORDER BY place) AS vec
    FROM (SELECT pid, place, count(*) AS known, avg(number) AS mean FROM numbers GROUP BY ALL)
    GROUP BY pid
)
SELECT pid, coalesce(known, 0)::INT AS known_tags, coalesce(vec, [0::DOUBLE FOR place IN range(24)]) AS vec
FROM user_profiles LEFT JOIN means USING (pid)
