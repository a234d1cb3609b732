WITH by_ring AS (
  SELECT feature_pos, sum(x1 * y2 - x2 * y1) / 2 AS area, sign(area) * if(ring_pos = 0, 1, -1) AS weight,
         sum((x1 + x2) * (x1 * y2 - x2 * y1)) / 6 AS moment_x, sum((y1 + y2) * (x1 * y2 - x2 * y1)) / 6 AS moment_y
  FROM feature_edges GROUP BY feature_pos, polygon_pos, ring_pos
)
SELECT objectid, ident,
       sum(weight * moment_x) / nullif(sum(weight * area), 0) AS centroid_lon,
       sum(weight * moment_y) / nullif(sum(weight * area), 0) AS centroid_lat
FROM edition_in_use LEFT JOIN by_ring USING (feature_pos) GROUP BY ALL
