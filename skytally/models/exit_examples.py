"""Build examples for the exit models from the track points of visits with an observed change of region label.

Features use only the region boundaries and the aircraft's track up to the current point.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    cos,
    explode,
    floor,
    lit,
    octet_length,
    pmod,
    radians,
    sequence,
    sin,
    when,
)

from skytally.functions.columns import make_struct
from skytally.functions.epochs import DAY, MINUTE, period_index
from skytally.functions.sphere import KM_PER_DEGREE, bearing, turn_angle
from skytally.models.training import holdout_cut
from skytally.operators.reuse import prepare_lookup, materialize_with_metrics
from skytally.regions.airspace import Airspace
from skytally.regions.catalog import OUTSIDE_LABEL, all_inside_regions
from skytally.schemas import COORDINATE_COLUMNS, REPORT_KEY
from skytally.tracks.points import (
    MAX_STEP_SECONDS,
    TIME_AND_COORDINATE_COLUMNS,
    PREVIOUS_COORDINATE_COLUMNS,
    TRACK_ORDER,
    incoming_leg_columns,
)

# Look-ahead distances along the heading, spaced more densely near the aircraft.
PROBE_KM = [15 * step + 4 * step**2 for step in range(1, 17)]

_CELLS_PER_DEGREE = 2
_SECTOR_DEGREES = 10
_COURSE_KEY = ("cell_x", "cell_y", "sector")
_VISIT_KEY = ["icao24", "run_start"]


@dataclass(frozen=True)
class ExitExamples:
    """Airborne points inside a region, with the target columns `actual_next` and `actual_s`.

    `training` holds points whose visit ended before the holdout cutoff, and `held_out` holds points at or after it.
    `answers` lists the distinct `actual_next` classes in the training set.
    """

    training: DataFrame
    held_out: DataFrame
    answers: list[str]

    @classmethod
    def of(cls, fixes: DataFrame, airspace: Airspace) -> "ExitExamples":
        state_columns = (
            "on_ground",
            "velocity",
            "true_track",
            "baro_altitude",
            "vertical_rate",
        )
        points = TRACK_ORDER.with_run_start(
            airspace.label(
                fixes.select(*REPORT_KEY, *TIME_AND_COORDINATE_COLUMNS, *state_columns)
            ),
            "ident",
            MAX_STEP_SECONDS,
            before=[*TIME_AND_COORDINATE_COLUMNS, "true_track"],
            after=["ident", "time_position"],
        )
        cutoff = points.agg(holdout_cut("time_position")).first()[0]
        # Include the day in the join key to spread very long visits across tasks and avoid skew.
        day_of_visit = period_index(col("time_position") - col("run_start"), DAY)
        courses = _with_course(
            points.filter(~col("on_ground") & all_inside_regions("ident"))
        )
        exits = points.filter("next_ident != ident").select(
            *_VISIT_KEY,
            explode(sequence(lit(0), day_of_visit)).alias("day"),
            col("next_ident").alias("actual_next"),
            col("next_time_position").alias("exit_time"),
            (col("time_position") < cutoff).alias("is_training"),
        )
        examples, metrics = materialize_with_metrics(
            courses.withColumn("day", day_of_visit)
            .join(exits, [*_VISIT_KEY, "day"])
            .drop("day"),
            answers=collect_set(when(col("is_training"), col("actual_next"))),
        )
        examples = (
            examples.join(
                _find_region_ahead(examples, airspace), ["ident", *_COURSE_KEY], "left"
            )
            .fillna({"ahead": OUTSIDE_LABEL, "ahead_km": PROBE_KM[-1]})
            .withColumn("actual_s", col("exit_time") - col("time_position"))
        )
        held_out = examples.filter(col("time_position") >= cutoff)
        return cls(examples.filter("is_training"), held_out, sorted(metrics["answers"]))


def _with_course(points: DataFrame) -> DataFrame:
    """Derive motion features, grid cell and heading sector. Missing heading and speed come from the incoming leg."""
    leg = incoming_leg_columns()
    heading = coalesce(
        "true_track", bearing(PREVIOUS_COORDINATE_COLUMNS, COORDINATE_COLUMNS), lit(0.0)
    )
    return points.select(
        *_VISIT_KEY,
        "ident",
        *TIME_AND_COORDINATE_COLUMNS,
        "baro_altitude",
        "vertical_rate",
        heading.alias("heading"),
        coalesce("velocity", leg["speed_ms"]).alias("speed"),
        (turn_angle("previous_true_track", "true_track") * MINUTE / leg["gap_s"]).alias(
            "turn_per_minute"
        ),
        floor(col("longitude") * _CELLS_PER_DEGREE).alias("cell_x"),
        floor(col("latitude") * _CELLS_PER_DEGREE).alias("cell_y"),
        floor(pmod(heading, lit(360)) / _SECTOR_DEGREES).alias("sector"),
    )


def _find_region_ahead(examples: DataFrame, airspace: Airspace) -> DataFrame:
    """Build a lookup of the first different region label (`ahead`) and its distance for each distinct course.

    A course is a grid cell and heading sector within a region, so the lookup size is bounded regardless of data volume.
    """
    angle = radians((col("sector") + 0.5) * _SECTOR_DEGREES)
    lon, lat = (
        (col(column) + 0.5) / _CELLS_PER_DEGREE for column in ("cell_x", "cell_y")
    )
    distance_degrees = col("km") / KM_PER_DEGREE
    probes = (
        examples.select(col("ident").alias("origin"), *_COURSE_KEY)
        .distinct()
        .withColumn("km", explode(lit(PROBE_KM)))
        .withColumn(
            "longitude", lon + distance_degrees * sin(angle) / cos(radians(lat))
        )
        .withColumn("latitude", lat + distance_degrees * cos(angle))
    )
    exit_candidate = when(
        col("ident") != col("origin"), make_struct(ahead_km="km", ahead="ident")
    )
    nearest_exits = (
        airspace.label(probes)
        .groupBy("origin", *_COURSE_KEY)
        .agg(F.min(exit_candidate).alias("found"))
    )
    regions_ahead = nearest_exits.select(
        col("origin").alias("ident"), *_COURSE_KEY, "found.*"
    )
    return prepare_lookup(regions_ahead, octet_length(concat_ws("", "ident", "ahead")))
