-- Distinct power plants with the hazard tags as columns.
SELECT element_type, osmid, tags['name'] AS name, tags['operator'] AS operator,
       tags['plant:source'] AS plant_source, tags['plant:method'] AS plant_method,
       tags['plant:output:electricity'] AS plant_output, tags['source'] AS source, tags['power'] AS power,
       any_value(shape) AS shape
FROM map_features WHERE tags['power'] = 'plant'
GROUP BY element_type, osmid, name, operator, plant_source, plant_method, plant_output, source, power
