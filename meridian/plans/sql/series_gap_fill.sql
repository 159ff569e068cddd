-- Every hour between a series' first and last clean reading, interpolated where none is clean.
WITH c AS (
  SELECT DISTINCT respondent, type_name, strptime(period, '%Y-%m-%dT%H') AT TIME ZONE 'UTC' AS period,
         CAST(trim(value) AS DOUBLE) AS value
  FROM grid_readings
  WHERE regexp_matches(value, '^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$')
    AND regexp_matches(period, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}$')),
hours AS (
  SELECT respondent, type_name, unnest(generate_series(min(period), max(period), INTERVAL 1 HOUR)) AS period
  FROM c GROUP BY respondent, type_name),
placed AS (
  SELECT h.*, a.period AS p0, a.value AS v0, b.period AS p1, b.value AS v1
  FROM hours h
  ASOF JOIN c a ON h.respondent = a.respondent AND h.type_name = a.type_name AND h.period >= a.period
  ASOF JOIN c b ON h.respondent = b.respondent AND h.type_name = b.type_name AND h.period <= b.period)
SELECT respondent, type_name, period,
       CASE WHEN p0 = p1 THEN v0 ELSE v0 + (v1 - v0) * date_diff('hour', p0, period) / date_diff('hour', p0, p1) END AS value,
       p0 <> p1 AS filled, CAST(greatest(date_diff('hour', p0, p1) - 1, 0) AS INTEGER) AS gap_hours
FROM placed
