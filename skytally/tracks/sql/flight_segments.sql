WITH totals AS (
  SELECT icao24, start_time, max(time_position) AS end_time, count(*) AS points,
         sum(if(begins, 0, leg_km)) AS distance_km, max(geo_altitude) AS max_altitude
  FROM flight_points GROUP BY ALL
), favourite AS (
  SELECT icao24, start_time, trim(callsign, ' ') AS cleaned FROM flight_points WHERE cleaned != '' GROUP BY 1, 2, 3
  QUALIFY row_number() OVER (PARTITION BY icao24, start_time ORDER BY count(*) DESC, cleaned) = 1
)
SELECT icao24, start_time, end_time, points, cleaned AS callsign, distance_km, max_altitude
FROM totals LEFT JOIN favourite USING (icao24, start_time)
