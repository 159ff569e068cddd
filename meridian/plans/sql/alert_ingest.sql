-- Severe alerts, one row per usable fetch and alert id, with UTC times.
WITH f AS (SELECT DISTINCT fetch_id, state, status, body FROM alert_fetches
           WHERE status = 200 AND CASE WHEN coalesce(json_valid(body), false)
                                       THEN json_type(body, '$.features') = 'ARRAY' ELSE false END),
a AS (SELECT fetch_id, state, unnest(from_json(json_extract(body, '$.features'),
        '[{"properties":{"id":"VARCHAR","areaDesc":"VARCHAR","event":"VARCHAR","sent":"VARCHAR","onset":"VARCHAR","ends":"VARCHAR","geocode":{"SAME":["VARCHAR"]},"severity":"VARCHAR","certainty":"VARCHAR","urgency":"VARCHAR","headline":"VARCHAR","description":"VARCHAR"}}]')) AS feat
      FROM f)
SELECT DISTINCT fetch_id, feat.properties.id AS alert_id, state, feat.properties.areaDesc AS area,
       feat.properties.event AS event, try_cast(feat.properties.sent AS TIMESTAMPTZ) AS sent,
       try_cast(feat.properties.onset AS TIMESTAMPTZ) AS onset, try_cast(feat.properties.ends AS TIMESTAMPTZ) AS ends,
       feat.properties.geocode.SAME AS geocode, feat.properties.severity AS severity,
       feat.properties.certainty AS certainty, feat.properties.urgency AS urgency,
       feat.properties.headline AS headline, feat.properties.description AS descr
FROM a WHERE feat.properties.severity = 'Severe'
