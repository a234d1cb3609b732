SELECT objectid, feature_pos, ident, region_name, geometry_json FROM airspace_features
