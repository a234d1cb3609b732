WITH drawn AS (
  SELECT ident AS selected_ident, ident FROM region_list
  UNION SELECT selected_ident, incoming_airspace FROM entrance_board
  UNION SELECT selected_ident, outgoing_airspace FROM exit_board
)
SELECT selected_ident, ident, ident = selected_ident AS is_selected, centroid_lon, centroid_lat
FROM drawn JOIN region_catalog USING (ident) JOIN feature_centroids USING (objectid, ident)
