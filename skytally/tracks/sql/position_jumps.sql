SELECT icao24, time_position, longitude, latitude, speed_ms AS speed_in_ms,
       lead(speed_ms) OVER (PARTITION BY icao24 ORDER BY time_position) AS speed_out_ms
FROM track_points QUALIFY speed_in_ms > 400 AND speed_out_ms > 400
