"""Subtotals, sketches and quantiles of the traffic in each region."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    try_divide,
    xxhash64,
)

from skytally.functions.epochs import utc_date

ALTITUDE_BAND_METRES = 1000
# Aggregation levels of the altitude cube, indexed by Spark's grouping ID.
GRAINS = ["region_band", "region", "band", "all"]
# 2^14 registers give a standard error of about 0.8%.
SKETCH_PRECISION = 14
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def aggregate_by_altitude_band(
    positions: DataFrame, band_metres: int = ALTITUDE_BAND_METRES
) -> DataFrame:
    """Cube airborne positions by label and altitude band, with the aggregation level in `grain`.

    The cube expands each input row into four, so positions are pre-aggregated per aircraft.
    """
    band = (floor(col("geo_altitude") / band_metres) * band_metres).alias("band_m")
    per_aircraft = (
        positions.filter("NOT on_ground")
        .groupBy("ident", band, "icao24")
        .agg(
            count("*").alias("reports"),
            F.sum("velocity").alias("speed_sum"),
            count("velocity").alias("speeds"),
        )
    )
    return (
        per_aircraft.cube("ident", "band_m")
        .agg(
            get(lit(GRAINS), grouping_id().cast("int")).alias("grain"),
            F.sum("reports").alias("reports"),
            count_distinct("icao24").alias("aircraft"),
            try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("mean_velocity"),
        )
        .select("grain", "ident", "band_m", "reports", "aircraft", "mean_velocity")
    )


def build_aircraft_sketches(positions: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of the aircraft for each label and contact day."""
    # Hash the address first: sketches ignore empty strings, which count as addresses here.
    sketch = hll_sketch_agg(xxhash64("icao24"), SKETCH_PRECISION)
    per_day = positions.groupBy("ident", utc_date("last_contact").alias("contact_day"))
    return per_day.agg(count("*").alias("reports"), sketch.alias("sketch"))


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct aircraft per label and day, per label, per day and overall. A null key marks a total."""
    return sketches.cube("ident", "contact_day").agg(
        F.sum("reports").alias("reports"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("aircraft_estimate"),
    )


def region_quantiles(positions: DataFrame, visits: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of airborne altitude, airborne speed and dwell time per label."""
    airborne = positions.filter("NOT on_ground").unpivot(
        "ident", ["geo_altitude", "velocity"], "measure", "value"
    )
    dwell_times = visits.unpivot("ident", "dwell_s", "measure", "value")
    estimates = percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        airborne.unionByName(dwell_times)
        .filter("value IS NOT NULL")
        .groupBy("ident", "measure")
        .agg(
            count("*").alias("value_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES))
        )
    )
