-- Power plants with missing text attributes as 'NA' and their latest fetch time.
WITH p AS (SELECT element_type, osmid, any_value(tags) AS tags, max(fetched_at) AS fetched_at
           FROM map_features WHERE tags['power'] = 'plant' GROUP BY element_type, osmid)
SELECT element_type, osmid, coalesce(tags['name'], 'NA') AS name, coalesce(tags['operator'], 'NA') AS operator,
       coalesce(tags['plant:source'], 'NA') AS plant_source, coalesce(tags['plant:method'], 'NA') AS plant_method,
       coalesce(tags['plant:output:electricity'], 'NA') AS plant_output, coalesce(tags['source'], 'NA') AS source,
       fetched_at
FROM p
