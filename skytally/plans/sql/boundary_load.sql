-- with edition_in_use = downloaded_features
WITH spread AS (
  SELECT *, [v[1] FOR v IN flatten(flatten(parts))] AS xs, [v[2] FOR v IN flatten(flatten(parts))] AS ys
  FROM feature_shapes
)
SELECT file_id, feature_pos, objectid, ident, region_name, geometry_type,
       len(parts)::INT AS polygons, len(flatten(parts))::INT AS rings, len(xs)::INT AS vertices,
       list_min(xs) AS min_lon, list_min(ys) AS min_lat, list_max(xs) AS max_lon, list_max(ys) AS max_lat
FROM spread
