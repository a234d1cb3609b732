SELECT ident, objectid, region_name, area_km2, total_events, entrances_per_hour, exits_per_hour, events_per_hour,
       events_per_hour / nullif(area_km2, 0) AS events_per_hour_per_area
FROM region_catalog JOIN feature_areas USING (objectid, ident) JOIN traffic_rates USING (ident)
