WITH legs AS (
  SELECT *, lag({longitude: longitude, latitude: latitude, geo_altitude: geo_altitude})
              OVER (PARTITION BY icao24 ORDER BY time_position) AS earlier
  FROM track_reports QUALIFY gap_s <= 300
), ticks AS (
  SELECT *, unnest([s FOR s IN range(time_position - gap_s + 1, time_position) IF s % 60 = 0]) AS tick FROM legs
)
SELECT icao24, time_position AS tick, longitude, latitude, geo_altitude, false AS interpolated
FROM track_reports WHERE time_position % 60 = 0
UNION ALL
SELECT icao24, tick,
       longitude + (earlier.longitude - longitude) * (time_position - tick) / gap_s,
       latitude + (earlier.latitude - latitude) * (time_position - tick) / gap_s,
       geo_altitude + (earlier.geo_altitude - geo_altitude) * (time_position - tick) / gap_s, true
FROM ticks
