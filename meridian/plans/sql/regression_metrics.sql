-- Test-row R², RMSE and MAE of the training genre-mean predictor.
WITH m AS (SELECT * FROM track_features WHERE (genre IS NULL OR genre NOT IN ('Children''s Music', 'Comedy', 'World', '''Children''s Music''')) AND genre IS NOT NULL AND artist_name IS NOT NULL AND popularity IS NOT NULL AND acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL AND duration_ms IS NOT NULL AND key IS NOT NULL AND mode IS NOT NULL), sp AS (SELECT *, CASE WHEN CAST(('0x' || substr(md5('1:' || CAST(unnamed_0 AS VARCHAR)), 1, 8)) AS UBIGINT) < 0.3 * 4294967296 THEN 'test' ELSE 'train' END AS split FROM m),
g AS (SELECT genre, avg(popularity) AS g_mean FROM sp WHERE split = 'train' GROUP BY genre),
a AS (SELECT avg(popularity) AS all_mean FROM sp WHERE split = 'train'),
p AS (SELECT sp.popularity, coalesce(g.g_mean, a.all_mean) AS prediction
      FROM sp LEFT JOIN g USING (genre), a WHERE split = 'test')
SELECT 'genre_mean' AS model, count(*) AS rows,
       CASE WHEN var_pop(popularity) > 0 THEN 1 - avg((popularity - prediction) ^ 2) / var_pop(popularity) END AS r2,
       sqrt(avg((popularity - prediction) ^ 2)) AS rmse, avg(abs(popularity - prediction)) AS mae
FROM p
