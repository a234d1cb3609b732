SELECT ['region_band', 'region', 'band', 'all'][grouping(ident, band_m) + 1] AS grain, ident, band_m,
       count(*) AS reports, count(DISTINCT icao24) AS aircraft, avg(velocity) AS mean_velocity
FROM (SELECT *, floor(geo_altitude / 1000)::BIGINT * 1000 AS band_m FROM spatial_enrich WHERE NOT on_ground)
GROUP BY CUBE (ident, band_m) HAVING count(*) > 0
