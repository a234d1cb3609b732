"""Anomaly scoring of flights by their deviation from overall traffic patterns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    floor,
    greatest,
    lit,
    log,
    octet_length,
    pmod,
    sqrt,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from skytally.functions.columns import make_struct
from skytally.functions.sphere import bearing
from skytally.operators.reuse import prepare_lookup, materialize_with_metrics
from skytally.schemas import COORDINATE_COLUMNS
from skytally.tracks.flights import FLIGHT_KEY, flight_points
from skytally.tracks.points import PREVIOUS_COORDINATE_COLUMNS

REASONS = ("path", "speed", "sequence")

_LANE_KEY = ["cell_x", "cell_y", "octant"]
_HANDOVER_KEY = ["origin", "ident"]
_BAND_METRES = 1000
# Sentinel for a missing heading or altitude, which gets its own bucket.
_UNKNOWN = -(2**31)


def score_flights(labelled_df: DataFrame) -> DataFrame:
    """Return one row per flight with three anomaly scores, each relative to all flights.

    - `path_oddity`: how few aircraft fly through its one-degree cells in the same direction.
    - `speed_oddity`: how far its speed is from the mean for its altitude band, in standard deviations.
    - `sequence_oddity`: the rarity of its least common handover among those leaving the same region.

    The spatial baselines count distinct aircraft rather than reports, so repetition cannot make an aircraft normal.
    `score` combines the positive z-scores of the three, and `main_reason` names the largest.
    """
    flights_df, score_stats = materialize_with_metrics(
        _compute_anomaly_scores(_with_point_features(labelled_df)),
        **{
            reason: array(avg(f"{reason}_oddity"), stddev_pop(f"{reason}_oddity"))
            for reason in REASONS
        },
    )
    z_scores = {
        reason: _positive_z_score(col(f"{reason}_oddity"), *stats)
        for reason, stats in score_stats.items()
    }
    top_reason = greatest(
        *(
            make_struct(amount=z_score, reason=lit(reason))
            for reason, z_score in z_scores.items()
        )
    )
    scored_df = flights_df.withColumn(
        "score", sqrt(sum(z_score**2 for z_score in z_scores.values()))
    )
    return scored_df.withColumn(
        "main_reason", when(col("score") > 0, top_reason["reason"])
    )


def _with_point_features(labelled_df: DataFrame) -> DataFrame:
    """Return airborne points with their lane (cell and heading octant), altitude `band` and previous region (`origin`)."""
    heading = pmod(
        coalesce(
            "true_track", bearing(PREVIOUS_COORDINATE_COLUMNS, COORDINATE_COLUMNS)
        ),
        lit(360),
    )
    points_df = flight_points(
        labelled_df,
        ["ident", "velocity", "true_track", "baro_altitude"],
        before=[*COORDINATE_COLUMNS, "ident"],
    )
    return points_df.select(
        *FLIGHT_KEY,
        floor("longitude").alias("cell_x"),
        floor("latitude").alias("cell_y"),
        coalesce(floor(heading / 45), lit(_UNKNOWN)).alias("octant"),
        coalesce(floor(col("baro_altitude") / _BAND_METRES), lit(_UNKNOWN)).alias(
            "band"
        ),
        when(col("begins"), col("ident"))
        .otherwise(col("previous_ident"))
        .alias("origin"),
        "ident",
        "velocity",
    )


def _compute_anomaly_scores(points_df: DataFrame) -> DataFrame:
    lane_counts_df = points_df.groupBy(*_LANE_KEY).agg(
        count_distinct("icao24").alias("lane_aircraft")
    )
    speed_stats_df = points_df.groupBy("band").agg(
        avg("velocity").alias("usual"), stddev_pop("velocity").alias("spread")
    )
    handovers_df = (
        points_df.filter("origin != ident")
        .groupBy(*_HANDOVER_KEY)
        .agg(count_distinct("icao24").alias("takers"))
        .withColumn(
            "rarity",
            log(F.sum("takers").over(Window.partitionBy("origin")) / col("takers")),
        )
    )
    speed_z_score = try_divide(col("velocity") - col("usual"), "spread")
    return (
        points_df.join(prepare_lookup(lane_counts_df), _LANE_KEY)
        .join(prepare_lookup(speed_stats_df), "band")
        .join(
            prepare_lookup(handovers_df, octet_length(concat(*_HANDOVER_KEY))),
            _HANDOVER_KEY,
            "left",
        )
        .groupBy(*FLIGHT_KEY)
        .agg(
            count("*").alias("points"),
            avg(1 / sqrt("lane_aircraft")).alias("path_oddity"),
            zeroifnull(sqrt(avg(speed_z_score**2))).alias("speed_oddity"),
            zeroifnull(F.max("rarity")).alias("sequence_oddity"),
        )
    )


def _positive_z_score(
    score: Column, mean: float | None, stddev: float | None
) -> Column:
    """Return the z-score, or 0 if the score is below the mean or there is no variance."""
    return greatest(try_divide(score - lit(mean), lit(stddev)), lit(0.0))
