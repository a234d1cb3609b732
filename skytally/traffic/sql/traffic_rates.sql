WITH entering AS (SELECT ident_new AS ident, count(*) AS n FROM region_transitions GROUP BY 1),
     leaving AS (SELECT ident_prev AS ident, count(*) AS n FROM region_transitions GROUP BY 1)
SELECT ident, coalesce(entering.n, 0) AS total_entrances, coalesce(leaving.n, 0) AS total_exits,
       total_entrances + total_exits AS total_events, total_entrances / observed_hours AS entrances_per_hour,
       total_exits / observed_hours AS exits_per_hour, total_events / observed_hours AS events_per_hour
FROM entering FULL JOIN leaving USING (ident) LEFT JOIN observation_span ON true
