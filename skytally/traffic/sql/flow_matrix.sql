WITH pairs AS (
  SELECT ident_prev, ident_new, count(*) AS transitions, count(DISTINCT icao24) AS aircraft
  FROM region_transitions GROUP BY ALL
)
SELECT there.*, there.transitions / (SELECT observed_hours FROM observation_span) AS per_hour,
       there.transitions / sum(there.transitions) OVER (PARTITION BY there.ident_prev) AS exit_share,
       there.transitions - coalesce(back.transitions, 0) AS net_flow
FROM pairs there LEFT JOIN pairs back ON back.ident_prev = there.ident_new AND back.ident_new = there.ident_prev
