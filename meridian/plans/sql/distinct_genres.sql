-- Distinct genre values with track and distinct artist counts.
SELECT genre, count(*) AS tracks, count(DISTINCT artist_name) AS artists FROM track_features GROUP BY genre
