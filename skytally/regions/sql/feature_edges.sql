SELECT feature_pos, polygon_pos, ring_pos, x AS x1, y AS y1, lead(x) OVER ring AS x2, lead(y) OVER ring AS y2
FROM feature_vertices
WINDOW ring AS (PARTITION BY feature_pos, polygon_pos, ring_pos ORDER BY vertex_pos)
QUALIFY x2 IS NOT NULL
