WITH RECURSIVE busy AS (
  SELECT [lattice, i, j] AS hexagon, i + lattice / 2 AS u, j + lattice / 2 AS v, reports
  FROM cruising_hexbin QUALIFY reports >= 2 * avg(reports) OVER ()
), touching AS (
  SELECT a.hexagon, b.hexagon AS neighbour
  FROM busy a JOIN busy b ON abs(a.u - b.u) = 1 AND a.v = b.v OR abs(a.u - b.u) = 0.5 AND abs(a.v - b.v) = 0.5
), reached AS (
  SELECT hexagon, hexagon AS origin FROM busy
  UNION
  SELECT neighbour, origin FROM reached JOIN touching USING (hexagon)
)
SELECT corridor[1] AS lattice, corridor[2] AS i, corridor[3] AS j, count(*) AS hexagons,
       sum(reports)::BIGINT AS reports, max(reports) AS peak_reports
FROM busy JOIN (SELECT hexagon, min(origin) AS corridor FROM reached GROUP BY ALL) USING (hexagon)
GROUP BY corridor
