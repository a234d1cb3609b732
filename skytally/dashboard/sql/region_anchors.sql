SELECT selected_ident, max(time_position) AS anchor_time
FROM related_regions LEFT JOIN spatial_enrich ON ident = related_ident AND NOT on_ground
GROUP BY selected_ident
