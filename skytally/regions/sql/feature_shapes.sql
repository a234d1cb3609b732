WITH parsed AS (SELECT *, try_cast(geometry_json AS JSON) AS g FROM edition_in_use)
SELECT * EXCLUDE (g, geometry_json),
       CASE WHEN (g ->> 'type') IN ('Polygon', 'MultiPolygon') THEN g ->> 'type' END AS geometry_type,
       CASE geometry_type WHEN 'Polygon' THEN [try_cast(g -> 'coordinates' AS DOUBLE[][][])]
                          WHEN 'MultiPolygon' THEN try_cast(g -> 'coordinates' AS DOUBLE[][][][]) END AS parts
FROM parsed
