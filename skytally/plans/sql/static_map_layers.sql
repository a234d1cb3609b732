SELECT 'aircraft' AS layer, ident, callsign, longitude AS x, latitude AS y, NULL::DOUBLE AS amount
FROM latest_by_callsign
UNION ALL
SELECT 'legend', ident, NULL, NULL, NULL, row_number() OVER (ORDER BY ident) FROM latest_by_callsign GROUP BY ident
UNION ALL
SELECT 'density', NULL, NULL, centre_lon, centre_lat, reports FROM cruising_hexbin
UNION ALL
SELECT 'region', ident, NULL, centroid_lon, centroid_lat, events_per_hour_per_area
FROM traffic_transform JOIN feature_centroids USING (objectid, ident)
