WITH steps AS (
  SELECT [floor(4 * longitude)::INT, floor(4 * latitude)::INT] AS target, lag(target) OVER track AS source
  FROM track_points WINDOW track AS (PARTITION BY icao24 ORDER BY time_position)
  QUALIFY NOT on_ground AND NOT lag(on_ground) OVER track AND gap_s <= 900 AND speed_ms <= 400
)
SELECT source, target, count(*) AS moves FROM steps WHERE source != target GROUP BY ALL
