-- Topic hours with more matching posts than each of the 168 hours before.
WITH p AS (SELECT DISTINCT post_id, account, created_at, lang, text FROM posts),
t AS (SELECT topic, list_distinct(string_split_regex(trim(lower(topic)), '\s+')) AS words FROM topics),
m AS (SELECT topic, CAST(floor(epoch(created_at) / 3600) AS BIGINT) AS h, post_id, account, created_at FROM p, t
      WHERE lang = 'en' AND list_has_all(regexp_extract_all(lower(text), '[a-z]+'), t.words)),
hourly AS (SELECT topic, h, count(*) AS posts, count(DISTINCT account) AS accounts,
                  first(account ORDER BY created_at, post_id) AS first_account
           FROM m GROUP BY topic, h),
weeks AS (SELECT a.topic, a.h, a.posts, a.accounts, coalesce(max(b.posts), 0) AS week_max,
                 coalesce(sum(b.posts), 0) / 168 AS week_mean, a.first_account
          FROM hourly a LEFT JOIN hourly b ON a.topic = b.topic AND b.h BETWEEN a.h - 168 AND a.h - 1
          GROUP BY ALL)
SELECT topic, to_timestamp(h * 3600) AS hour, posts, accounts, week_max, week_mean, first_account FROM weeks
WHERE posts > week_max AND h - 168 >= (SELECT min(floor(epoch(created_at) / 3600)) FROM posts)
