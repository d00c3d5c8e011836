WITH candidates AS {{keyword_candidates}}
SELECT DISTINCT label, a.word AS word_a, b.word AS word_b
FROM candidates AS a JOIN candidates AS b USING (label, text_no)
WHERE a.word < b.word AND abs(a.place - b.place) <= 5
