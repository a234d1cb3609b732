SELECT ident, polygon_pos, ring_pos, vertex_pos, x AS longitude, y AS latitude, geometry_type, total_events
FROM traffic_transform JOIN region_catalog USING (ident) JOIN feature_vertices USING (feature_pos)
