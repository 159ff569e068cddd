-- Usable area rows whose stripped code is named by a severe alert.
WITH f AS (SELECT DISTINCT fetch_id, status, body FROM alert_fetches
           WHERE status = 200 AND CASE WHEN coalesce(json_valid(body), false)
                                       THEN json_type(body, '$.features') = 'ARRAY' ELSE false END),
a AS (SELECT unnest(from_json(json_extract(body, '$.features'),
        '[{"properties":{"severity":"VARCHAR","geocode":{"SAME":["VARCHAR"]}}}]')) AS feat FROM f),
c AS (SELECT DISTINCT regexp_replace(code, '^0+', '') AS code
      FROM (SELECT unnest(feat.properties.geocode.SAME) AS code FROM a WHERE feat.properties.severity = 'Severe'))
SELECT area_code, area_name, state, CASE WHEN shape.srid IN (4326, 4269) THEN {'kind': shape.kind, 'srid': 4326, 'parts': shape.parts} ELSE {'kind': shape.kind, 'srid': 4326, 'parts': list_transform(shape.parts, lambda p: list_transform(p, lambda r: list_transform(r, lambda v: {'x': v.x * 180 / 20037508.342789244, 'y': 360 / pi() * atan(exp(v.y / 6378137)) - 90})))} END AS shape
FROM areas WHERE shape IS NOT NULL AND shape.srid IN (4326, 4269, 3857)
  AND regexp_replace(area_code, '^0+', '') IN (SELECT code FROM c WHERE code <> '')
