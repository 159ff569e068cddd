-- The model table: allowed genres, no missing values, leftover columns dropped.
WITH m AS (SELECT * FROM track_features WHERE (genre IS NULL OR genre NOT IN ('Children''s Music', 'Comedy', 'World', '''Children''s Music''')) AND genre IS NOT NULL AND artist_name IS NOT NULL AND popularity IS NOT NULL AND acousticness IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND loudness IS NOT NULL AND speechiness IS NOT NULL AND tempo IS NOT NULL AND valence IS NOT NULL AND duration_ms IS NOT NULL AND key IS NOT NULL AND mode IS NOT NULL)
SELECT unnamed_0, genre, artist_name, popularity, acousticness, danceability, energy, instrumentalness,
       liveness, loudness, speechiness, tempo, valence, duration_ms, key, mode FROM m
