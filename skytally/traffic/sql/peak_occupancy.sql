WITH by_day AS (
  SELECT *, unnest(generate_series(first_time // 86400, last_time // 86400)) AS d
  FROM region_visits WHERE ident != 'Outside National Airspace'
), moments AS (
  SELECT ident, d, greatest(first_time, d * 86400) AS moment FROM by_day
), counted AS (
  SELECT *, (SELECT count(*) FROM region_visits v
             WHERE v.ident = moments.ident AND moment BETWEEN v.first_time AND v.last_time) AS present
  FROM moments
)
SELECT ident, DATE '1970-01-01' + d::INT AS traffic_day, max(present) AS peak_aircraft,
       first(moment ORDER BY present DESC, moment) AS peak_time, count(*) AS visits
FROM counted GROUP BY ident, d
