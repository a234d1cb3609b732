SELECT make_timestamp(last_contact * 1000000)::DATE AS contact_day, position_source,
       count(*) AS reports, count(DISTINCT icao24) AS aircraft,
       count(*) FILTER (ingest_seq NOT IN (SELECT ingest_seq FROM state_upsert)) AS replaced,
       count(*) FILTER (time_position IS NULL OR longitude IS NULL OR latitude IS NULL) AS no_fix,
       count(*) FILTER (last_contact - time_position > 60) AS stale_fix,
       count(*) FILTER (callsign IS NULL OR trim(callsign, ' ') = '') AS no_callsign,
       count(*) FILTER (NOT on_ground AND geo_altitude IS NULL) AS no_altitude,
       count(*) FILTER (longitude + latitude IS NOT NULL
                        AND ingest_seq NOT IN (SELECT ingest_seq FROM bbox_filter)) AS outside_box
FROM state_reports GROUP BY 1, 2
