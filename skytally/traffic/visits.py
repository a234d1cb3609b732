"""Sessionize fixes into region visits and derive transitions and occupancy. Each input fix has one `ident`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    nullif,
    sequence,
    struct,
    when,
)

from skytally.functions.columns import explode_records, make_struct
from skytally.functions.epochs import DAY, period_index, utc_date
from skytally.operators.timeline import Timeline
from skytally.tracks.points import MAX_STEP_SECONDS, TRACK_ORDER
from skytally.traffic.transitions import is_region_change

MIN_CONFIRMATION_POINTS = 3

VISIT_ORDER = Timeline(("icao24",), "first_time", slice_seconds=7 * DAY)


def find_visits(labelled: DataFrame) -> DataFrame:
    """Return one row per contiguous run of fixes with the same label, with the preceding and following labels."""
    # Each of these is non-null on at most one point of a visit, so max() just picks that point's value.
    came_from = when(col("begins"), col("previous_ident"))
    went_to = nullif("next_ident", "ident")
    endpoint_aggs = [
        F.max(came_from).alias("came_from"),
        F.max(went_to).alias("went_to"),
    ]
    return (
        TRACK_ORDER.run_pieces(
            labelled, "ident", MAX_STEP_SECONDS, endpoint_aggs, after=["ident"]
        )
        .groupBy(*TRACK_ORDER.run_key, "ident")
        .agg(
            F.max("last_time").alias("last_time"),
            F.sum("row_count").alias("points"),
            F.max("came_from").alias("came_from"),
            F.max("went_to").alias("went_to"),
        )
        .withColumnRenamed("run_start", "first_time")
        .withColumn("dwell_s", col("last_time") - col("first_time"))
        .select(
            "icao24",
            "first_time",
            "last_time",
            "ident",
            "dwell_s",
            "points",
            "came_from",
            "went_to",
        )
    )


def find_confirmed_transitions(
    visits: DataFrame, min_points: int = MIN_CONFIRMATION_POINTS
) -> DataFrame:
    """Return region changes between visits of at least `min_points` points, to exclude glitches and border jitter."""
    confirmed = visits.filter(col("points") >= min_points)
    return VISIT_ORDER.steps_where(
        confirmed, is_region_change(), before=["ident", "last_time"]
    ).selectExpr(
        "icao24",
        "first_time AS time_position",
        "previous_ident AS ident_prev",
        "ident AS ident_new",
        "first_time - previous_last_time AS unconfirmed_s",
    )


def daily_peak_occupancy(visits: DataFrame) -> DataFrame:
    """Return the peak number of concurrent visits per label and UTC day, and the first second it was reached.

    Arrivals and departures are netted per second first, so each running-sum partition has at most 86,401 rows.
    """
    days = explode(
        sequence(period_index("first_time", DAY), period_index("last_time", DAY))
    )
    day_start = col("day") * DAY
    arrival = make_struct(second=greatest("first_time", day_start), change=lit(1))
    departure = make_struct(
        second=least(col("last_time") + 1, day_start + DAY), change=lit(-1)
    )
    return (
        visits.withColumn("day", days)
        .select(
            "ident",
            utc_date(day_start).alias("traffic_day"),
            explode_records(arrival, departure),
        )
        .groupBy("ident", "traffic_day", "second")
        .agg(
            F.sum("change").alias("net_change"),
            count_if(col("change") > 0).alias("arrivals"),
        )
        .withColumn(
            "present",
            F.sum("net_change").over(
                Window.partitionBy("ident", "traffic_day").orderBy("second")
            ),
        )
        .groupBy("ident", "traffic_day")
        .agg(
            F.max("present").alias("peak_aircraft"),
            max_by("second", struct("present", -col("second"))).alias("peak_time"),
            F.sum("arrivals").alias("visits"),
        )
    )
