-- Newest 5,000 non-reply posts of each followed outlet, with their position.
WITH p AS (SELECT DISTINCT post_id, account, created_at, is_reply, text FROM posts),
k AS (SELECT account, post_id, created_at, text,
             row_number() OVER (PARTITION BY account ORDER BY created_at DESC, post_id DESC) AS position
      FROM p WHERE NOT is_reply AND account IN (SELECT account FROM outlets))
SELECT account AS agency, post_id, created_at, CAST(position AS INTEGER) AS position, text
FROM k WHERE position <= 5000
