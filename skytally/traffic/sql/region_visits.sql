WITH linked AS (
  SELECT icao24, time_position, ident,
         CASE WHEN gap_s <= 900 THEN lag(ident) OVER track END AS earlier,
         CASE WHEN lead(gap_s) OVER track <= 900 THEN lead(ident) OVER track END AS later
  FROM labelled_points WINDOW track AS (PARTITION BY icao24 ORDER BY time_position)
), numbered AS (
  SELECT *, count(*) FILTER (earlier IS DISTINCT FROM ident) OVER (PARTITION BY icao24 ORDER BY time_position) AS visit
  FROM linked
)
SELECT icao24, min(time_position) AS first_time, max(time_position) AS last_time, ident,
       last_time - first_time AS dwell_s, count(*) AS points,
       first(earlier ORDER BY time_position) AS came_from, last(later ORDER BY time_position) AS went_to
FROM numbered GROUP BY icao24, visit, ident
