SELECT b.icao24, b.time_position, if(a.on_ground, 'takeoff', 'landing') AS movement, b.callsign,
       if(a.on_ground, a.longitude, b.longitude) AS longitude, if(a.on_ground, a.latitude, b.latitude) AS latitude,
       if(a.on_ground, a.ident, b.ident) AS ident
FROM labelled_points a JOIN labelled_points b ON a.icao24 = b.icao24 AND a.time_position = b.time_position - b.gap_s
WHERE b.gap_s <= 900 AND a.on_ground != b.on_ground AND if(a.on_ground, b.baro_altitude, a.baro_altitude) < 3000
