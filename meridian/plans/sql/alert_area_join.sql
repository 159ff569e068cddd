-- One severe alert per (code, event, area), left-joined to the usable area rows of its code.
WITH f AS (SELECT DISTINCT fetch_id, state, status, body FROM alert_fetches
           WHERE status = 200 AND CASE WHEN coalesce(json_valid(body), false)
                                       THEN json_type(body, '$.features') = 'ARRAY' ELSE false END),
a AS (SELECT fetch_id, state, unnest(from_json(json_extract(body, '$.features'),
        '[{"properties":{"id":"VARCHAR","areaDesc":"VARCHAR","event":"VARCHAR","sent":"VARCHAR","urgency":"VARCHAR","severity":"VARCHAR","geocode":{"SAME":["VARCHAR"]}}}]')) AS feat FROM f),
s AS (SELECT DISTINCT fetch_id, state, feat.properties.id AS alert_id, feat.properties.areaDesc AS area,
             feat.properties.event AS event, feat.properties.urgency AS urgency,
             try_cast(feat.properties.sent AS TIMESTAMPTZ) AS sent, feat.properties.geocode.SAME AS same
      FROM a WHERE feat.properties.severity = 'Severe'),
e AS (SELECT *, regexp_replace(unnest(same), '^0+', '') AS code FROM s),
o AS (SELECT *, row_number() OVER (PARTITION BY code, event, area
                                   ORDER BY CASE WHEN urgency = 'Immediate' THEN 0 ELSE 1 END,
                                            sent DESC NULLS LAST, alert_id, state, fetch_id) AS rn FROM e),
ar AS (SELECT area_code, regexp_replace(area_code, '^0+', '') AS code, area_name FROM areas
       WHERE shape IS NOT NULL AND shape.srid IN (4326, 4269, 3857))
SELECT o.code, event, area, alert_id, state, urgency, sent, ar.area_code, ar.area_name
FROM o LEFT JOIN ar ON o.code = ar.code AND o.code <> '' WHERE rn = 1
