SELECT a.icao24 AS icao24_a, a.start_time AS start_a, b.icao24 AS icao24_b, b.start_time AS start_b, callsign,
       least(a.end_time, b.end_time) - greatest(a.start_time, b.start_time) AS overlap_s
FROM flight_segments a JOIN flight_segments b USING (callsign)
WHERE a.icao24 < b.icao24 AND overlap_s >= 0
