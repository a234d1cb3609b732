-- Ray casting against every edge at a report's latitude: the features it is inside or on the border of.
WITH rays AS (
  SELECT icao24, last_contact, e.*, longitude AS x, latitude AS y,
         (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS side
  FROM state_upsert JOIN feature_edges e ON latitude >= least(y1, y2) AND latitude <= greatest(y1, y2)
), by_ring AS (
  SELECT icao24, last_contact, feature_pos, polygon_pos, ring_pos,
         bool_or(side = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2)) AS touches,
         count(*) FILTER ((y1 > y) != (y2 > y) AND (side > 0) = (y2 > y1)) % 2 = 1 AS encloses
  FROM rays GROUP BY ALL HAVING touches OR encloses
), by_polygon AS (
  SELECT icao24, last_contact, feature_pos, bool_or(touches) AS touches, max(ring_pos) = 0 AS encloses
  FROM by_ring GROUP BY icao24, last_contact, feature_pos, polygon_pos
)
SELECT icao24, last_contact, feature_pos, NOT bool_or(touches) AS inside
FROM by_polygon WHERE touches OR encloses GROUP BY ALL
