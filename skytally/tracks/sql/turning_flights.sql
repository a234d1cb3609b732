WITH turning AS (
  SELECT *, fmod(true_track - lag(true_track) OVER flight + 180, 360) - 180 AS turn
  FROM flight_points WINDOW flight AS (PARTITION BY icao24, start_time ORDER BY time_position)
)
SELECT icao24, start_time, max(time_position) AS end_time, if(sum(turn) > 0, 'right', 'left') AS direction,
       abs(round(sum(turn), 3)) / 360 AS circles, avg(longitude) AS centre_lon, avg(latitude) AS centre_lat
FROM turning GROUP BY icao24, start_time HAVING circles >= 0.5
