-- Usable area rows with shapes in longitude/latitude degrees and stripped codes.
SELECT area_code, regexp_replace(area_code, '^0+', '') AS code, area_name, state, CASE WHEN shape.srid IN (4326, 4269) THEN {'kind': shape.kind, 'srid': 4326, 'parts': shape.parts} ELSE {'kind': shape.kind, 'srid': 4326, 'parts': list_transform(shape.parts, lambda p: list_transform(p, lambda r: list_transform(r, lambda v: {'x': v.x * 180 / 20037508.342789244, 'y': 360 / pi() * atan(exp(v.y / 6378137)) - 90})))} END AS shape
FROM areas WHERE shape IS NOT NULL AND shape.srid IN (4326, 4269, 3857)
