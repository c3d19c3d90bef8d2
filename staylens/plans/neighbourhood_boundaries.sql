WITH g AS (
  SELECT neighbourhood, json_extract_string(geometry, '$.type') AS geometry_type,
         CASE json_extract_string(geometry, '$.type')
              WHEN 'Polygon' THEN [CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
              WHEN 'MultiPolygon' THEN CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][]) END AS polygons
  FROM neighbourhood_shapes
)
SELECT neighbourhood, geometry_type, polygons,
       CAST(list_sum(list_transform(flatten(list_transform(polygons, lambda p: list_transform(p, lambda r: len(r)))),
                                    lambda n: n)) AS BIGINT) AS n_points
FROM g
