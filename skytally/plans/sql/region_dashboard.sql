SELECT selected_ident, anchor_time,
       (SELECT count(*) FROM related_regions WHERE selected_ident = a.selected_ident) AS related_count,
       (SELECT count(*) FROM active_regions WHERE selected_ident = a.selected_ident) AS active_count,
       (SELECT count(*) FROM entrance_board WHERE selected_ident = a.selected_ident) AS entrances,
       (SELECT count(*) FROM exit_board WHERE selected_ident = a.selected_ident) AS exits,
       (SELECT count(*) FROM aircraft_status WHERE selected_ident = a.selected_ident AND status = 'Entered') AS entered,
       (SELECT count(*) FROM aircraft_status WHERE selected_ident = a.selected_ident AND status = 'Exited') AS exited,
       (SELECT count(*) FROM aircraft_status WHERE selected_ident = a.selected_ident AND status = 'Neither') AS neither
FROM region_anchors a
