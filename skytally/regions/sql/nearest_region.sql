WITH borders AS (
  SELECT ident, x1, y1, x2 - x1 AS dx, y2 - y1 AS dy FROM feature_edges JOIN region_catalog USING (feature_pos)
), pairs AS (
  SELECT icao24, last_contact, b.ident, dx, dy, longitude - x1 AS px, latitude - y1 AS py,
         least(1, greatest(0, (px * dx + py * dy) / nullif(dx * dx + dy * dy, 0))) AS t
  FROM spatial_enrich p LEFT JOIN borders b ON true
  WHERE p.ident = 'Outside National Airspace' AND longitude + latitude IS NOT NULL
), closest AS (
  SELECT icao24, last_contact, ident, min(sqrt((px - t * dx) ^ 2 + (py - t * dy) ^ 2)) AS distance
  FROM pairs GROUP BY icao24, last_contact, ident
  QUALIFY distance IS NULL OR distance <= min(distance) OVER (PARTITION BY icao24, last_contact) + 1e-9
)
SELECT icao24, last_contact, min(ident) AS nearest_ident, round(min(distance), 9) AS distance_deg
FROM closest GROUP BY ALL
