-- Series length in clean rows and whether it exceeds window 24 plus horizon 72.
WITH c AS (SELECT DISTINCT respondent, type_name, strptime(period, '%Y-%m-%dT%H') AT TIME ZONE 'UTC' AS period, CAST(value AS DOUBLE) AS value FROM grid_readings WHERE regexp_matches(value, '^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$') AND regexp_matches(period, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}$'))
SELECT respondent, type_name, count(*) AS n, count(*) > 96 AS kept FROM c GROUP BY respondent, type_name
