-- Persistence forecast (last training value) errors over the 72 holdout rows.
WITH c AS (SELECT DISTINCT respondent, type_name, strptime(period, '%Y-%m-%dT%H') AT TIME ZONE 'UTC' AS period, CAST(value AS DOUBLE) AS value FROM grid_readings WHERE regexp_matches(value, '^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$') AND regexp_matches(period, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}$')), s AS (SELECT *, row_number() OVER (PARTITION BY respondent, type_name ORDER BY period) - 1 AS pos, count(*) OVER (PARTITION BY respondent, type_name) AS n FROM c), h AS (SELECT *, CASE WHEN pos >= n - 72 THEN 'test' ELSE 'train' END AS split FROM s WHERE n > 96),
f AS (SELECT respondent, type_name, value AS forecast FROM h WHERE pos = n - 73)
SELECT respondent, type_name, avg(abs(h.value - f.forecast)) AS mae,
       sqrt(avg((h.value - f.forecast) * (h.value - f.forecast))) AS rmse
FROM h JOIN f USING (respondent, type_name) WHERE split = 'test' GROUP BY ALL
