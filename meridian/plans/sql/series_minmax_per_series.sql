-- Min-max scaling of each kept series by the range of its training rows.
WITH c AS (SELECT DISTINCT respondent, type_name, strptime(period, '%Y-%m-%dT%H') AT TIME ZONE 'UTC' AS period, CAST(value AS DOUBLE) AS value FROM grid_readings WHERE regexp_matches(value, '^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$') AND regexp_matches(period, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}$')), s AS (SELECT *, row_number() OVER (PARTITION BY respondent, type_name ORDER BY period) - 1 AS pos, count(*) OVER (PARTITION BY respondent, type_name) AS n FROM c), h AS (SELECT *, CASE WHEN pos >= n - 72 THEN 'test' ELSE 'train' END AS split FROM s WHERE n > 96),
r AS (SELECT respondent, type_name, min(value) AS lo, max(value) AS hi FROM h WHERE split = 'train' GROUP BY ALL)
SELECT respondent, type_name, period, split, lo, hi,
       CASE WHEN hi = lo THEN 0.0 ELSE (value - lo) / (hi - lo) END AS scaled
FROM h JOIN r USING (respondent, type_name)
