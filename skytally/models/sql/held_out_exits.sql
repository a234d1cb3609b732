SELECT p.icao24, p.time_position, p.ident, v.went_to AS actual_next, after.time_position - p.time_position AS actual_s
FROM labelled_points p
JOIN region_visits v ON v.icao24 = p.icao24 AND p.time_position BETWEEN v.first_time AND v.last_time
JOIN track_points after ON after.icao24 = p.icao24 AND after.time_position - after.gap_s = v.last_time
WHERE NOT p.on_ground AND p.ident != 'Outside National Airspace' AND v.went_to IS NOT NULL
  AND p.time_position >= (SELECT max(time_position) - 172800 FROM track_points)
