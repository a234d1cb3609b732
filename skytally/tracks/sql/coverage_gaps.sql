WITH followed AS (
  SELECT *, lead(time_position) OVER (PARTITION BY icao24 ORDER BY time_position) - time_position AS silence,
         max(time_position) OVER () AS newest
  FROM track_points
), judged AS (
  SELECT *, coalesce(silence > 300, true) AS lost FROM followed WHERE NOT on_ground AND time_position < newest - 300
)
SELECT floor(longitude)::INT AS cell_x, floor(latitude)::INT AS cell_y, count(*) AS points,
       count(*) FILTER (lost) AS dropouts, count(DISTINCT icao24) FILTER (lost) AS aircraft_lost,
       dropouts / points AS dropout_share, median(silence::DOUBLE) FILTER (lost) AS median_gap_s
FROM judged GROUP BY 1, 2
