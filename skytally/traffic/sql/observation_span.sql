SELECT min(time_position) AS first_time, max(time_position) AS last_time, last_time - first_time AS span_seconds,
       (span_seconds + 60) / 3600 AS observed_hours
FROM state_upsert HAVING first_time IS NOT NULL
