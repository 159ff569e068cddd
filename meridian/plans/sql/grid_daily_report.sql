-- Daily energy and emissions per balancing area in November 2024.
WITH clean AS (SELECT DISTINCT respondent, type_name, period, TRY_CAST(value AS DOUBLE) AS v FROM grid_readings
               WHERE period >= '2024-11-01' AND period < '2024-12-01' AND TRY_CAST(value AS DOUBLE) IS NOT NULL),
h AS (SELECT respondent, period, max(v) FILTER (type_name = 'Demand') AS d, max(v) FILTER (type_name = 'Net generation') AS g,
             max(v) FILTER (type_name = 'Total interchange') AS i, max(v) FILTER (type_name = 'CO2 Emissions Generated') AS c
      FROM clean WHERE type_name IN ('Demand', 'Net generation', 'Total interchange', 'CO2 Emissions Generated')
      GROUP BY ALL)
SELECT respondent, CAST(left(period, 10) AS DATE) AS day, sum(d), sum(g), sum(i), sum(c), count(g - i - d), sum(g - i - d),
       sum(c) FILTER (g IS NOT NULL) / nullif(sum(g) FILTER (c IS NOT NULL), 0)
FROM h GROUP BY ALL
