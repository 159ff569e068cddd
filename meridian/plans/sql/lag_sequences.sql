-- The previous 24 clean values of each row as its window, the row's value as target.
WITH c AS (SELECT DISTINCT respondent, type_name, strptime(period, '%Y-%m-%dT%H') AT TIME ZONE 'UTC' AS period, CAST(value AS DOUBLE) AS value FROM grid_readings WHERE regexp_matches(value, '^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$') AND regexp_matches(period, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}$')),
w AS (SELECT respondent, type_name, period, value,
             row_number() OVER (PARTITION BY respondent, type_name ORDER BY period) - 1 AS pos,
             list(value) OVER (PARTITION BY respondent, type_name ORDER BY period
                               ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS win
      FROM c)
SELECT respondent, type_name, period, win AS "window", value AS target FROM w WHERE pos >= 24
