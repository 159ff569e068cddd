-- The 720 hourly instants after each series' last clean period.
WITH c AS (SELECT DISTINCT respondent, type_name, strptime(period, '%Y-%m-%dT%H') AT TIME ZONE 'UTC' AS period, CAST(value AS DOUBLE) AS value FROM grid_readings WHERE regexp_matches(value, '^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$') AND regexp_matches(period, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}$')),
l AS (SELECT respondent, type_name, max(period) AS last FROM c GROUP BY ALL)
SELECT respondent, type_name, CAST(step AS INTEGER) AS step, last + step * INTERVAL 1 HOUR AS period
FROM l, range(1, 721) AS t(step)
