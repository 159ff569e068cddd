-- Tracks whose genre is missing or not one of the four excluded values.
SELECT unnamed_0, genre, artist_name, track_name, popularity FROM track_features
WHERE genre IS NULL OR genre NOT IN ('Children''s Music', 'Comedy', 'World', '''Children''s Music''')
