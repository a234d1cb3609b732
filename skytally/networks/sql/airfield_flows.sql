WITH at_sites AS (
  SELECT *, row_number() OVER (PARTITION BY icao24 ORDER BY time_position) AS n
  FROM takeoffs_landings
  LEFT JOIN (
    SELECT DISTINCT longitude, latitude, site
    FROM surface_reports JOIN ground_sites ON site[1] = cell_x AND site[2] = cell_y
  ) USING (longitude, latitude)
)
SELECT a.site[1] AS origin_x, a.site[2] AS origin_y, b.site[1] AS destination_x, b.site[2] AS destination_y,
       min(a.ident) AS origin_ident, min(b.ident) AS destination_ident, count(*) AS trips,
       count(DISTINCT a.icao24) AS aircraft, avg(b.time_position - a.time_position) AS mean_duration_s
FROM at_sites a JOIN at_sites b ON a.icao24 = b.icao24 AND a.n + 1 = b.n
WHERE a.movement = 'takeoff' AND b.movement = 'landing' AND a.site IS NOT NULL AND b.site IS NOT NULL
GROUP BY a.site, b.site
