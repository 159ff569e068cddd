-- Distinct zero-stripped SAME codes named by severe alerts.
WITH f AS (SELECT DISTINCT fetch_id, state, status, body FROM alert_fetches WHERE status = 200 AND json_valid(body) AND json_type(body, '$.features') = 'ARRAY'), a AS (SELECT fetch_id, state, unnest(from_json(json_extract(body, '$.features'), '[{"properties":{"id":"VARCHAR","event":"VARCHAR","sent":"VARCHAR","severity":"VARCHAR","urgency":"VARCHAR","geocode":{"SAME":["VARCHAR"]}}}]')) AS feat FROM f), s AS (SELECT fetch_id, state, feat.properties.id AS alert_id, feat.properties.event AS event, feat.properties.urgency AS urgency, try_cast(feat.properties.sent AS TIMESTAMPTZ) AS sent, feat.properties.geocode.SAME AS same FROM a WHERE feat.properties.severity = 'Severe')
SELECT DISTINCT regexp_replace(code, '^0+', '') AS code FROM (SELECT unnest(same) AS code FROM s) WHERE code IS NOT NULL
