-- Per series: rows, repeats, unusable values, span and missing hours.
WITH d AS (SELECT period, respondent, respondent_name, type, type_name, value, value_units, count(*) AS copies
           FROM grid_readings GROUP BY ALL),
g AS (SELECT *, CASE WHEN regexp_matches(value, '^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$') AND regexp_matches(period, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}$') THEN strptime(period, '%Y-%m-%dT%H') AT TIME ZONE 'UTC' END AS ok_period FROM d)
SELECT respondent, type_name, CAST(sum(copies) AS BIGINT) AS rows, CAST(sum(copies) - count(*) AS BIGINT) AS repeats,
       count(*) FILTER (WHERE NOT coalesce(regexp_matches(value, '^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$'), false)) AS bad,
       min(ok_period) AS first, max(ok_period) AS last, count(DISTINCT ok_period) AS present,
       coalesce(CAST(date_diff('hour', min(ok_period), max(ok_period)) + 1 AS BIGINT), 0) - count(DISTINCT ok_period) AS missing
FROM g GROUP BY respondent, type_name
