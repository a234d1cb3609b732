SELECT longitude, latitude, min(longitude) OVER () AS west, max(longitude) OVER () AS east,
       min(latitude) OVER () AS south, max(latitude) OVER () AS north
FROM spatial_enrich WHERE geo_altitude > 10000 AND longitude + latitude IS NOT NULL
