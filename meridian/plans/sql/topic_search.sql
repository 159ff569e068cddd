-- English posts of each outlet containing every word of a topic, newest 1,000 per pair.
WITH p AS (SELECT DISTINCT post_id, account, created_at, lang, text FROM posts),
t AS (SELECT topic, list_distinct(string_split_regex(trim(lower(topic)), '\s+')) AS words FROM topics),
m AS (SELECT p.account, t.topic, p.post_id, p.created_at, p.text
      FROM p JOIN outlets o ON p.account = o.account, t
      WHERE p.lang = 'en' AND list_has_all(regexp_extract_all(lower(p.text), '[a-z]+'), t.words)),
r AS (SELECT *, row_number() OVER (PARTITION BY account, topic ORDER BY created_at DESC, post_id DESC) AS rn FROM m)
SELECT account AS agency, topic, post_id, created_at, text FROM r WHERE rn <= 1000
