"""Datasets for the overview maps: latest positions, cruising density and samples for plotting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_first,
    desc_nulls_last,
    lit,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from skytally.functions.hexagons import HEXAGON_KEY, HEXAGONS_ACROSS, HexGrid
from skytally.ingest.reports import has_coordinates
from skytally.operators.latest import top_n_per_key
from skytally.operators.reuse import materialize_with_metrics
from skytally.regions.airspace import Airspace
from skytally.schemas import COORDINATE_COLUMNS, REPORT_KEY

# In the same unit as geo_altitude. Excludes the dense traffic around airports from the map.
CRUISING_ALTITUDE = 10000
SAMPLE_SIZE = 500

_SAMPLE_BUCKETS = 256


def latest_airborne(positions: DataFrame, nulls_first: bool = False) -> DataFrame:
    """Return the latest airborne position per callsign; null callsigns form one group.

    Reports with a null fix time rank last, unless `nulls_first` is set.
    """
    return _latest_per_callsign(positions, nulls_first, "ident")


def label_latest_airborne(
    reports: DataFrame, airspace: Airspace, nulls_first: bool = False
) -> DataFrame:
    """Equivalent to `latest_airborne(airspace.enrich(reports))`, but labels only the latest report per callsign."""
    return airspace.label(_latest_per_callsign(reports, nulls_first))


def _latest_per_callsign(
    reports: DataFrame, nulls_first: bool, *label_cols: str
) -> DataFrame:
    time_order = (
        desc_nulls_first("time_position")
        if nulls_first
        else desc_nulls_last("time_position")
    )
    airborne = reports.filter("NOT on_ground")
    latest = top_n_per_key(
        airborne,
        ["callsign"],
        [time_order, desc("last_contact"), "icao24", *label_cols],
    )
    return latest.select(
        "callsign",
        "icao24",
        "time_position",
        "last_contact",
        *COORDINATE_COLUMNS,
        *label_cols
    )


def is_cruising(min_altitude: float = CRUISING_ALTITUDE) -> Column:
    return col("geo_altitude") > min_altitude


def cruising_density(
    positions: DataFrame,
    min_altitude: float = CRUISING_ALTITUDE,
    grid_size: int = HEXAGONS_ACROSS,
) -> DataFrame:
    """Count positions strictly above `min_altitude` in a hexagonal grid covering their bounding box."""
    points, extent = materialize_with_metrics(
        positions.filter(is_cruising(min_altitude) & has_coordinates()).select(
            *COORDINATE_COLUMNS
        ),
        west=zeroifnull(F.min("longitude")),
        east=zeroifnull(F.max("longitude")),
        south=zeroifnull(F.min("latitude")),
        north=zeroifnull(F.max("latitude")),
    )
    grid = HexGrid.covering(**extent, across=grid_size)
    hexagons = points.select(grid.hexagon().alias("hexagon")).select("hexagon.*")
    return with_centres(
        hexagons.groupBy(*HEXAGON_KEY).agg(count("*").alias("reports")), grid
    )


def with_centres(counts: DataFrame, grid: HexGrid) -> DataFrame:
    return counts.select(*HEXAGON_KEY, *grid.centre(), "reports")


def sample_per_region(
    positions: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Uniformly sample each label's airborne positions by taking the smallest hashes, independent of row order.

    The top-N runs in two stages, per salt bucket and then per region, so no task processes a whole region.
    The positions are scanned twice, to sample and to count, and are never materialized.
    """
    population = positions.filter(~col("on_ground") & has_coordinates()).select(
        "ident", *REPORT_KEY, *COORDINATE_COLUMNS
    )
    salted = population.withColumns(
        {
            "lot": xxhash64(lit(seed), "ident", *REPORT_KEY),
            "share": spark_partition_id() % _SAMPLE_BUCKETS,
        }
    )
    sort_cols = ["lot", *REPORT_KEY]
    sample = top_n_per_key(
        top_n_per_key(salted, ["ident", "share"], sort_cols, size),
        ["ident"],
        sort_cols,
        size,
    )
    population_counts = population.groupBy("ident").agg(count("*").alias("population"))
    return sample.drop("lot", "share").join(population_counts, "ident")
