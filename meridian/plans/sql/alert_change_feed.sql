-- Each usable fetch against the one before it in its state, alert by alert.
WITH fetches AS (
  SELECT DISTINCT fetch_id, state, fetched_at, body FROM alert_fetches
  WHERE status = 200 AND json_valid(body) AND json_type(body, '$.features') = 'ARRAY'),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY fetched_at, fetch_id) AS n FROM fetches),
listed AS (
  SELECT state, n, json_extract_string(f, '$.properties.id') AS alert_id,
         min(json_extract_string(f, '$.properties.event')) AS event
  FROM (SELECT state, n, unnest(CAST(json_extract(body, '$.features') AS JSON[])) AS f FROM numbered)
  WHERE json_extract_string(f, '$.properties.severity') = 'Severe'
    AND json_extract_string(f, '$.properties.id') IS NOT NULL
  GROUP BY ALL),
changes AS (
  SELECT state, n, alert_id, 'new' AS change, event FROM listed a WHERE NOT EXISTS (
    SELECT 1 FROM listed b WHERE b.state = a.state AND b.alert_id = a.alert_id AND b.n = a.n - 1)
  UNION ALL
  SELECT state, n + 1, alert_id, 'gone', event FROM listed a WHERE NOT EXISTS (
    SELECT 1 FROM listed b WHERE b.state = a.state AND b.alert_id = a.alert_id AND b.n = a.n + 1))
SELECT fetch_id, alert_id, state, fetched_at, change, event FROM changes JOIN numbered USING (state, n)
