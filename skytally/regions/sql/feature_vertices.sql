WITH by_polygon AS (
  SELECT feature_pos, (generate_subscripts(parts, 1) - 1)::INT AS polygon_pos, unnest(parts) AS rings
  FROM feature_shapes
), by_ring AS (
  SELECT feature_pos, polygon_pos, (generate_subscripts(rings, 1) - 1)::INT AS ring_pos, unnest(rings) AS ring
  FROM by_polygon
)
SELECT feature_pos, polygon_pos, ring_pos, (generate_subscripts(ring, 1) - 1)::INT AS vertex_pos,
       unnest(ring)[1] AS x, unnest(ring)[2] AS y
FROM by_ring
