-- The constants are those of EPSG:5070: eccentricity, cone constant n and Snyder's C.
WITH polar AS (
  SELECT *, sin(radians(y)) AS s, sqrt(0.00669438002290::DOUBLE) AS e, 0.6029027690657588::DOUBLE AS n,
         (1 - e * e) * (s / (1 - e * e * s * s) - ln((1 - e * s) / (1 + e * s)) / (2 * e)) AS q,
         6378.137 * sqrt(1.3491820315609688::DOUBLE - n * q) / n AS rho, n * radians(x + 96) AS theta
  FROM feature_vertices
), wedges AS (
  SELECT *, rho * lead(rho) OVER ring * sin(lead(theta) OVER ring - theta) / 2 AS wedge
  FROM polar WINDOW ring AS (PARTITION BY feature_pos, polygon_pos, ring_pos ORDER BY vertex_pos)
), by_ring AS (
  SELECT feature_pos, abs(sum(wedge)) * if(ring_pos = 0, 1, -1) AS area
  FROM wedges GROUP BY feature_pos, polygon_pos, ring_pos
)
SELECT objectid, ident, sum(area) AS area_km2
FROM edition_in_use LEFT JOIN by_ring USING (feature_pos) GROUP BY ALL
