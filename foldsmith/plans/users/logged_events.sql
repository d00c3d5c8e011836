-- Each logged event that has a user and a time, once.
SELECT DISTINCT event_id, pid, tagid, event_ms
FROM tag_log
WHERE pid IS NOT NULL AND event_ms IS NOT NULL
