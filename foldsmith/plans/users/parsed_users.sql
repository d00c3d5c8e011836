-- The users with their split and both lists parsed; a null or malformed list is null.
SELECT
    *,
    CASE WHEN label IS NULL THEN 'test' ELSE 'train' END AS split,
    CASE WHEN json_valid(tagid) AND regexp_full_match(tagid, '\s*\[\s*(-?\d+\s*(,\s*-?\d+\s*)*)?\]\s*')
        THEN regexp_extract_all(tagid, '-?\d+')::BIGINT[] END AS tags,
    CASE WHEN json_valid(tagtime) AND regexp_full_match(tagtime, '\s*\[\s*([-+.\deE]+\s*(,\s*[-+.\deE]+\s*)*)?\]\s*')
        THEN [trunc(entry::DOUBLE)::BIGINT FOR entry IN regexp_extract_all(tagtime, '[-+.\deE]+')] END AS times
FROM user_profiles
