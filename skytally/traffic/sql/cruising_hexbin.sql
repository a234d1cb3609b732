WITH widened AS (
  SELECT *, if(west = east, if(west = 0, 0.1, 0.1 * abs(west)), 0) AS wider,
         if(south = north, if(south = 0, 0.1, 0.1 * abs(south)), 0) AS taller,
         1e-9 * ((east + wider) - (west - wider)) AS padding
  FROM cruising_points
), scaled AS (
  SELECT west - wider - padding AS x0, (east + wider + padding - x0) / 100 AS sx, (longitude - x0) / sx AS u,
         south - taller AS y0, (north + taller - y0) / 57 AS sy, (latitude - y0) / sy AS v
  FROM widened
), binned AS (
  SELECT *, if((u - round_even(u, 0)) ^ 2 + 3 * (v - round_even(v, 0)) ^ 2
               < (u - floor(u) - 0.5) ^ 2 + 3 * (v - floor(v) - 0.5) ^ 2, 0, 1) AS lattice,
         if(lattice = 0, round_even(u, 0), floor(u))::INT AS i, if(lattice = 0, round_even(v, 0), floor(v))::INT AS j
  FROM scaled
)
SELECT lattice, i, j, x0 + (i + lattice / 2) * sx AS centre_lon, y0 + (j + lattice / 2) * sy AS centre_lat,
       count(*) AS reports
FROM binned GROUP BY ALL
