WITH RECURSIVE grounded AS (
  SELECT *, floor(64 * longitude)::INT AS x, floor(64 * latitude)::INT AS y
  FROM state_upsert WHERE on_ground AND longitude + latitude IS NOT NULL
), occupied AS (
  SELECT DISTINCT x, y FROM grounded
), reached AS (
  SELECT x, y, [x, y] AS origin FROM occupied
  UNION
  SELECT o.x, o.y, origin
  FROM reached r JOIN occupied o ON o.x BETWEEN r.x - 1 AND r.x + 1 AND abs(o.y - r.y) <= 1
)
SELECT * FROM grounded JOIN (SELECT x, y, min(origin) AS site FROM reached GROUP BY ALL) USING (x, y)
