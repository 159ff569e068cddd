-- Per state and event: distinct severe alerts, immediate ones, named codes and sent range.
WITH f AS (SELECT DISTINCT fetch_id, state, status, body FROM alert_fetches WHERE status = 200 AND json_valid(body) AND json_type(body, '$.features') = 'ARRAY'), a AS (SELECT fetch_id, state, unnest(from_json(json_extract(body, '$.features'), '[{"properties":{"id":"VARCHAR","event":"VARCHAR","sent":"VARCHAR","severity":"VARCHAR","urgency":"VARCHAR","geocode":{"SAME":["VARCHAR"]}}}]')) AS feat FROM f), s AS (SELECT fetch_id, state, feat.properties.id AS alert_id, feat.properties.event AS event, feat.properties.urgency AS urgency, try_cast(feat.properties.sent AS TIMESTAMPTZ) AS sent, feat.properties.geocode.SAME AS same FROM a WHERE feat.properties.severity = 'Severe'),
c AS (SELECT state, event, count(DISTINCT code) AS codes FROM (
        SELECT state, event, regexp_replace(unnest(same), '^0+', '') AS code FROM s) WHERE code <> '' GROUP BY ALL)
SELECT state, event, count(DISTINCT alert_id) AS alerts,
       count(DISTINCT alert_id) FILTER (WHERE urgency = 'Immediate') AS immediate,
       coalesce(any_value(c.codes), 0) AS codes, min(sent) AS first_sent, max(sent) AS last_sent
FROM s LEFT JOIN c USING (state, event) GROUP BY state, event
