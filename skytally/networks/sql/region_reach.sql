WITH RECURSIVE links AS (
  SELECT DISTINCT ident_prev, ident_new FROM confirmed_transitions
  WHERE unconfirmed_s <= 900 AND 'Outside National Airspace' NOT IN (ident_prev, ident_new)
), walks AS (
  SELECT ident_prev AS from_ident, ident_new AS to_ident, 1 AS hops, 1::HUGEINT AS ways, ident_new AS next_ident
  FROM links
  UNION ALL
  SELECT from_ident, ident_new, hops + 1, sum(ways), min(next_ident)
  FROM walks JOIN links ON ident_prev = to_ident WHERE hops < 20 GROUP BY from_ident, ident_new, hops
)
SELECT from_ident, to_ident, min(hops) AS hops, arg_min(ways, hops)::BIGINT AS shortest_paths,
       arg_min(next_ident, hops) AS next_ident
FROM walks WHERE from_ident != to_ident GROUP BY from_ident, to_ident
