-- with state_upsert = feed_reports
-- with edition_in_use = newest_edition
SELECT * FROM traffic_transform
