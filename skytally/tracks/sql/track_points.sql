SELECT icao24, time_position, last_contact, longitude, latitude, on_ground, gap_s, leg_km, speed_ms
FROM track_reports
