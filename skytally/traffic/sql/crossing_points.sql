WITH legs AS (
  SELECT icao24, time_position, gap_s, lag(ident) OVER track AS ident_prev, ident AS ident_new,
         lag(longitude) OVER track AS x, lag(latitude) OVER track AS y, longitude - x AS dx, latitude - y AS dy
  FROM labelled_points WINDOW track AS (PARTITION BY icao24 ORDER BY time_position)
  QUALIFY gap_s <= 900 AND ident_prev != ident_new
), solved AS (
  SELECT l.* EXCLUDE (ident), dx * (y2 - y1) - dy * (x2 - x1) AS determinant,
         (x1 - x) * dy - (y1 - y) * dx AS off_line,
         ((x1 - x) * (y2 - y1) - (y1 - y) * (x2 - x1)) / nullif(determinant, 0) AS on_leg,
         off_line / nullif(determinant, 0) AS on_edge,
         ((x1 - x) * dx + (y1 - y) * dy) / (dx * dx + dy * dy) AS end1,
         ((x2 - x) * dx + (y2 - y) * dy) / (dx * dx + dy * dy) AS end2
  FROM (SELECT *, unnest([ident_prev, ident_new]) AS ident FROM legs) l
  JOIN region_catalog USING (ident) JOIN feature_edges USING (feature_pos)
), earliest AS (
  SELECT icao24, time_position, gap_s, ident_prev, ident_new, x, y, dx, dy,
         least(1, greatest(0, min(coalesce(on_leg, least(end1, end2))))) AS t
  FROM solved
  WHERE on_leg BETWEEN -1e-12 AND 1 + 1e-12 AND on_edge BETWEEN -1e-12 AND 1 + 1e-12
     OR determinant = 0 AND off_line = 0 AND least(end1, end2) <= 1 AND greatest(end1, end2) >= 0
  GROUP BY ALL
)
SELECT icao24, time_position, ident_prev, ident_new, x + t * dx AS crossing_lon, y + t * dy AS crossing_lat,
       time_position - (1 - t) * gap_s AS crossing_time
FROM earliest
