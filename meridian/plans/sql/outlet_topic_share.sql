-- Weekly share of each followed outlet's English posts matching each topic.
WITH p AS (SELECT DISTINCT post_id, account, created_at, lang, text FROM posts
           WHERE lang = 'en' AND account IN (SELECT account FROM outlets)),
w AS (SELECT *, date_trunc('week', CAST(created_at AT TIME ZONE 'UTC' AS DATE)) AS week FROM p),
tot AS (SELECT account, week, count(*) AS total FROM w GROUP BY ALL),
t AS (SELECT topic, list_distinct(string_split_regex(trim(lower(topic)), '\s+')) AS words FROM topics),
m AS (SELECT account, topic, week, count(*) AS posts FROM w, t
      WHERE list_has_all(regexp_extract_all(lower(w.text), '[a-z]+'), t.words) GROUP BY ALL)
SELECT m.account AS agency, topic, CAST(m.week AS DATE) AS week, posts, total, posts / total AS share
FROM m JOIN tot USING (account, week)
