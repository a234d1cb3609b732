WITH clock AS (SELECT unnest(generate_series(first_time // 3600, last_time // 3600)) AS h FROM observation_span),
     entering AS (SELECT ident_new AS ident, time_position // 3600 AS h, count(*) AS n
                  FROM region_transitions GROUP BY ALL),
     leaving AS (SELECT ident_prev AS ident, time_position // 3600 AS h, count(*) AS n
                  FROM region_transitions GROUP BY ALL),
     seen AS (SELECT ident, time_position // 3600 AS h, count(DISTINCT icao24) AS n FROM spatial_enrich GROUP BY ALL)
SELECT ident, make_timestamp(h * 3600 * 1000000) AS hour_start,
       coalesce(entering.n, 0) AS entrances, coalesce(leaving.n, 0) AS exits, coalesce(seen.n, 0) AS aircraft,
       (sum(entrances + exits) OVER (PARTITION BY ident ORDER BY h ROWS 23 PRECEDING))::BIGINT AS events_24h
FROM region_catalog JOIN clock ON true
LEFT JOIN entering USING (ident, h) LEFT JOIN leaving USING (ident, h) LEFT JOIN seen USING (ident, h)
