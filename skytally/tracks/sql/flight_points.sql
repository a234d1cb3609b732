WITH marked AS (
  SELECT *, coalesce(gap_s > 900 OR lag(on_ground) OVER (PARTITION BY icao24 ORDER BY time_position), true) AS begins
  FROM track_reports
)
SELECT *, max(time_position) FILTER (begins) OVER (PARTITION BY icao24 ORDER BY time_position) AS start_time
FROM marked WHERE NOT on_ground
