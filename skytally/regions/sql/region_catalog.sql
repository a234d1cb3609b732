SELECT ident, objectid, feature_pos, region_name, geometry_type
FROM feature_shapes
WHERE ident IN ('ZAB', 'ZAU', 'ZBW', 'ZDC', 'ZDV', 'ZFW', 'ZHU', 'ZID', 'ZJX', 'ZKC',
                'ZLA', 'ZLC', 'ZMA', 'ZME', 'ZMP', 'ZNY', 'ZOA', 'ZOB', 'ZSE', 'ZTL')
  AND (ident != 'ZNY' OR objectid = 114)
QUALIFY row_number() OVER (PARTITION BY ident ORDER BY feature_pos) = 1
