-- Posting rate per followed outlet: capped distinct non-reply posts over the period.
WITH p AS (SELECT DISTINCT post_id, account, is_reply FROM posts),
c AS (SELECT account, count(*) AS n FROM p WHERE NOT is_reply GROUP BY account)
SELECT o.account AS agency,
       CAST(least(coalesce(c.n, 0), 5000) AS BIGINT) AS tweets_w,
       least(coalesce(c.n, 0), 5000) / CAST(o.period_days AS DOUBLE) AS tweets_d,
       least(coalesce(c.n, 0), 5000) / (24.0 * o.period_days) AS tweets_h
FROM outlets o LEFT JOIN c USING (account)
