-- Ten Soundtrack tracks drawn by the md5 of '1:' and the key.
SELECT unnamed_0, genre, track_name FROM track_features WHERE genre = 'Soundtrack'
ORDER BY md5('1:' || CAST(unnamed_0 AS VARCHAR)), unnamed_0 LIMIT 10
