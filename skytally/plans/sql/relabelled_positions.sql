-- with edition_in_use = newest_edition
SELECT * FROM spatial_enrich WHERE EXISTS (FROM newest_edition)
