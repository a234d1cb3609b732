"""Hexagonal binning on two interleaved lattices (Carr et al., Scatterplot matrix techniques for large N, 1987)."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, lit, rint, when

from skytally.functions.columns import make_struct

HEXAGON_KEY = ("lattice", "i", "j")
HEXAGONS_ACROSS = 100


@dataclass(frozen=True)
class HexGrid:
    """Hexagonal grid with lattice 0 at integer steps from the corner and lattice 1 offset by half a step per axis."""

    west: float
    south: float
    lon_step: float
    lat_step: float

    @classmethod
    def covering(
        cls,
        west: float,
        east: float,
        south: float,
        north: float,
        across: int = HEXAGONS_ACROSS,
    ) -> "HexGrid":
        """Build a grid `across` hexagons wide, slightly padded so that the west and east bounds fall inside it."""
        west, east = _pad_range(west, east)
        south, north = _pad_range(south, north)
        margin = 1e-9 * (east - west)
        west, east = west - margin, east + margin
        num_rows = max(int(across / math.sqrt(3)), 1)
        return cls(west, south, (east - west) / across, (north - south) / num_rows)

    def hexagon(self, lon: str = "longitude", lat: str = "latitude") -> Column:
        """Return the (lattice, i, j) struct of the hexagon centre nearest to a point. Ties go to lattice 1."""
        u = (col(lon) - self.west) / self.lon_step
        v = (col(lat) - self.south) / self.lat_step

        def build_candidate(
            lattice: int, i: Column, j: Column
        ) -> tuple[Column, Column]:
            du, dv = u - i - lattice / 2, v - j - lattice / 2
            return du * du + 3 * (dv * dv), make_struct(
                lattice=lit(lattice), i=i.cast("int"), j=j.cast("int")
            )

        base_dist_sq, base_hex = build_candidate(0, rint(u), rint(v))
        offset_dist_sq, offset_hex = build_candidate(1, floor(u), floor(v))
        return when(base_dist_sq < offset_dist_sq, base_hex).otherwise(offset_hex)

    def centre(self) -> tuple[Column, Column]:
        """Compute `centre_lon` and `centre_lat` from the `lattice`, `i` and `j` columns."""
        offset = col("lattice") / 2
        return (
            ((col("i") + offset) * self.lon_step + self.west).alias("centre_lon"),
            ((col("j") + offset) * self.lat_step + self.south).alias("centre_lat"),
        )


def _pad_range(low: float, high: float) -> tuple[float, float]:
    if low < high:
        return low, high
    margin = 0.1 * abs(low) or 0.1
    return low - margin, high + margin
