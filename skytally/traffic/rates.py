"""Region entrance, exit and handover counts, and their rates per hour and per unit area."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    count_distinct,
    count_if,
    equal_null,
    explode,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    try_divide,
    try_subtract,
    when,
)

from skytally.functions.columns import explode_records, make_struct
from skytally.functions.epochs import HOUR, period_index, utc_timestamp
from skytally.functions.polygons import area_km2
from skytally.ingest.reports import REPORT_ORDER
from skytally.operators.polygon_index import PolygonIndex
from skytally.operators.reuse import materialize_with_metrics
from skytally.regions.boundaries import with_shapes
from skytally.traffic.transitions import (
    POSITION_ORDER,
    is_region_change,
    with_trimmed_ident,
)

# Added to the observed span so that it includes both the first and the last minute.
SPAN_PADDING_SECONDS = 60
TRAILING_HOURS = 24


def observed_hours() -> Column:
    """Return the aggregate for the observed hours, the denominator of all hourly rates. Includes collection gaps."""
    return (
        F.max("time_position").cast("double")
        - F.min("time_position")
        + SPAN_PADDING_SECONDS
    ) / HOUR


def observed_span(reports: DataFrame) -> DataFrame:
    """Return the first and last fix time and the observed hours, or no rows if no report has a fix time."""
    first_time = F.min("time_position")
    last_time = F.max("time_position")
    span = reports.agg(
        first_time.alias("first_time"),
        last_time.alias("last_time"),
        try_subtract(last_time, first_time).alias("span_seconds"),
        observed_hours().alias("observed_hours"),
    )
    return span.filter("first_time IS NOT NULL")


@dataclass(frozen=True)
class Flows:
    """Region `transitions` (`icao24`, `ident_prev`, `ident_new`) and the observation period in `hours`."""

    transitions: DataFrame
    hours: float | None

    @classmethod
    def of_positions(cls, positions: DataFrame) -> "Flows":
        """Compute the transitions and the observed span in one pass, retaining track endpoints to measure the span."""
        is_track_endpoint = isnull("previous_time_position") | isnull(
            "next_time_position"
        )
        steps = POSITION_ORDER.steps_where(
            with_trimmed_ident(positions),
            is_region_change() | is_track_endpoint,
            before=["ident", "time_position"],
            after=["time_position"],
        )
        steps, metrics = materialize_with_metrics(
            steps.selectExpr(
                "icao24",
                "time_position",
                "previous_ident AS ident_prev",
                "ident AS ident_new",
            ),
            hours=observed_hours(),
        )
        return cls(steps.filter("ident_prev != ident_new"), metrics["hours"])

    def rates(self, keep_exit_only: bool = True) -> DataFrame:
        """Return totals and hourly rates per label, including the outside label.

        Regions with exits but no entrances are included unless `keep_exit_only` is false.
        """
        entrance_event = make_struct(ident="ident_new", enters=lit(True))
        exit_event = make_struct(ident="ident_prev", enters=lit(False))
        totals = (
            self.transitions.select(explode_records(entrance_event, exit_event))
            .groupBy("ident")
            .agg(
                count_if("enters").alias("total_entrances"),
                count_if(~col("enters")).alias("total_exits"),
                F.count("*").alias("total_events"),
            )
        )
        rate_cols = {
            f"{kind}_per_hour": self._per_hour(f"total_{kind}")
            for kind in ("entrances", "exits", "events")
        }
        return (
            totals if keep_exit_only else totals.filter("total_entrances > 0")
        ).withColumns(rate_cols)

    def region_metrics(
        self, regions: DataFrame, keep_exit_only: bool = True
    ) -> DataFrame:
        """Return the geometry, area, hourly rates and rate per square kilometre of each region with traffic."""
        region_rates = regions.join(self.rates(keep_exit_only), "ident").withColumn(
            "area_km2", area_km2("polygons")
        )
        return region_rates.select(
            "ident",
            "objectid",
            "region_name",
            "area_km2",
            "total_events",
            "entrances_per_hour",
            "exits_per_hour",
            "events_per_hour",
            try_divide("events_per_hour", "area_km2").alias("events_per_hour_per_area"),
            "properties",
            "geometry_type",
            "polygons",
        )

    def matrix(self) -> DataFrame:
        """Return the hourly rate, share of the origin's exits and net flow of each origin-destination pair."""
        pair_cols = ("ident_prev", "ident_new")
        count = col("transitions")
        origin_total = F.sum(count).over(Window.partitionBy("ident_prev"))
        bidirectional_total = F.sum(count).over(
            Window.partitionBy(least(*pair_cols), greatest(*pair_cols))
        )
        return (
            self.transitions.groupBy(*pair_cols)
            .agg(
                F.count("*").alias("transitions"),
                count_distinct("icao24").alias("aircraft"),
            )
            .withColumn("per_hour", self._per_hour("transitions"))
            .withColumns(
                {
                    "exit_share": count / origin_total,
                    "net_flow": count - (bidirectional_total - count),
                }
            )
        )

    def _per_hour(self, count_col: str) -> Column:
        return col(count_col) / lit(self.hours).cast("double")


def hourly_traffic(positions: DataFrame, regions: DataFrame) -> DataFrame:
    """Return a zero-filled hourly time series per region over the observed span, with a trailing 24-hour total."""
    active_hours, span = materialize_with_metrics(
        _aggregate_active_hours(positions), first=F.min("hour"), last=F.max("hour")
    )
    all_hours = sequence(
        lit(span["first"]).cast("bigint"), lit(span["last"]).cast("bigint")
    )
    trailing_window = (
        Window.partitionBy("ident")
        .orderBy("hour")
        .rowsBetween(1 - TRAILING_HOURS, Window.currentRow)
    )
    return (
        regions.select("ident", explode(all_hours).alias("hour"))
        .join(active_hours, ["ident", "hour"], "left")
        .fillna(0)
        .select(
            "ident",
            utc_timestamp(col("hour") * HOUR).alias("hour_start"),
            "entrances",
            "exits",
            "aircraft",
            F.sum(col("entrances") + col("exits"))
            .over(trailing_window)
            .alias("events_24h"),
        )
    )


def traffic_per_feature(reports: DataFrame, features: DataFrame) -> DataFrame:
    """Count reports, aircraft, entrances and exits for each feature independently, regardless of overlaps.

    Each report's features stay in an array until its track has been sorted, so overlaps do not multiply
    the shuffled rows.
    """
    index = PolygonIndex(with_shapes(features).withColumnRenamed("objectid", "key"))
    is_inside = array_contains("inside", col("objectid"))
    was_inside = array_contains("previous_inside", col("objectid"))
    counts = (
        REPORT_ORDER.neighbours(index.locate(reports), before=["inside"])
        .withColumn(
            "objectid",
            explode(array_union("inside", coalesce("previous_inside", "inside"))),
        )
        .groupBy("objectid")
        .agg(
            count_if(is_inside).alias("reports"),
            count_distinct(when(is_inside, col("icao24"))).alias("aircraft"),
            count_if(~was_inside).alias("entrances"),
            count_if(~is_inside).alias("exits"),
        )
    )
    return (
        features.select("objectid", "ident").join(counts, "objectid", "left").fillna(0)
    )


def _aggregate_active_hours(positions: DataFrame) -> DataFrame:
    """Count entrances, exits and aircraft per label and hour, using only positions that start a new label or hour."""
    hour = period_index("time_position", HOUR)
    is_new_hour = ~equal_null(hour, period_index("previous_time_position", HOUR))
    steps = POSITION_ORDER.steps_where(
        with_trimmed_ident(positions),
        is_region_change() | is_new_hour,
        before=["ident", "time_position"],
    )
    affected_regions = when(
        is_region_change(), array("ident", "previous_ident")
    ).otherwise(array("ident"))
    is_current_region = col("region") == col("ident")
    return (
        steps.filter("time_position IS NOT NULL")
        .withColumn("region", explode(affected_regions))
        .groupBy("region", hour.alias("hour"))
        .agg(
            count_if(is_current_region & is_region_change()).alias("entrances"),
            count_if(~is_current_region).alias("exits"),
            count_distinct(when(is_current_region, col("icao24"))).alias("aircraft"),
        )
        .withColumnRenamed("region", "ident")
    )
