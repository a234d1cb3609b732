-- with cruising_points = cruising_points_in_box
SELECT * FROM cruising_hexbin
