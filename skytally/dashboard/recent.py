"""Views of recent activity in each region and its related regions.

Every view includes `selected_ident`, so a few shared joins compute all regions without a separate scan
of the positions per region.
"""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    desc,
    equal_null,
    expr,
    lit,
    lower,
    try_subtract,
    when,
)

from skytally.dashboard.history import ENTRANCE, EXIT, explode_handovers, region_scopes
from skytally.functions.epochs import time_of_day
from skytally.functions.polygons import centroid
from skytally.functions.sphere import heading_arrow
from skytally.operators.latest import top_n_per_key
from skytally.operators.reuse import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    total_bytes,
)
from skytally.operators.running import with_rank
from skytally.schemas import COORDINATE_COLUMNS
from skytally.sources.keyed_table import day_of
from skytally.sources.tables import FIX_DAY

WINDOW_SECONDS = 300
SUMMARY_COUNTS = (
    "related_count",
    "active_count",
    "entrances",
    "exits",
    "entered",
    "exited",
    "neither",
)


class RecentActivity:
    """Live views for all regions, or only for the `selected` region.

    Each region's window ends at its anchor time: the latest airborne fix in it and its related regions. This uses
    event time rather than wall-clock time, so stored history can be viewed at any later time.

    If precomputed `scopes` from `region_scopes` are passed, only the days that overlap a window are read. `positions`
    may then also be a function that loads the positions matching a predicate on the fix time.
    """

    def __init__(
        self,
        positions: DataFrame | Callable[[Column], DataFrame],
        transitions: DataFrame,
        selected: str | None = None,
        window_seconds: int = WINDOW_SECONDS,
        scopes: DataFrame | None = None,
    ):
        if scopes is None:
            scopes = region_scopes(positions.filter("NOT on_ground"), transitions)
        if selected is not None:
            scopes = scopes.filter(col("selected_ident") == selected)
        start = window_start(window_seconds)

        def collect_periods(end_col: str) -> Column:
            return collect_set(
                when(start <= col(end_col), concat_ws(" ", start, end_col))
            )

        scopes, metrics = materialize_with_metrics(
            scopes,
            size_bytes=total_bytes(),
            positions=collect_periods("anchor_time"),
            transitions=collect_periods("last_handover"),
        )
        self._scope = scopes.drop("last_handover")
        self._scope_bytes = metrics["size_bytes"]
        self._is_recent = col("time_position") >= start
        self._all_positions = positions
        self._position_periods = metrics["positions"]
        self._transitions = _filter_by_periods(transitions, metrics["transitions"])

    def positions(self) -> DataFrame:
        """Return the airborne positions in each region and its related regions within its window."""
        return self._positions.join(
            broadcast_if_small(self._scope, self._scope_bytes), "ident"
        ).filter(self._is_recent)

    def entrance_board(self) -> DataFrame:
        return self._board(ENTRANCE, other_name="incoming_airspace")

    def exit_board(self) -> DataFrame:
        return self._board(EXIT, other_name="outgoing_airspace")

    def active_regions(self, regions: DataFrame) -> DataFrame:
        """Return the regions to draw (the selected one and those on its boards), with centroids as label points."""
        centroids = regions.select("ident", centroid("polygons").alias("centre"))
        is_selected = (col("ident") == col("selected_ident")).alias("is_selected")
        return self._active.join(centroids, "ident").select(
            "selected_ident", "ident", is_selected, "centre.*"
        )

    def aircraft(self) -> DataFrame:
        """Return each aircraft's latest position in the active regions, with its status and heading arrow.

        Status is joined on callsign for consistency with the boards. An entrance takes precedence over an exit.
        """
        latest_positions = top_n_per_key(
            self.positions().join(
                self._active, ["selected_ident", "ident"], "left_semi"
            ),
            ["selected_ident", "icao24"],
            [desc("time_position"), desc("last_contact"), "ident"],
        )
        board_callsigns = (
            self._handovers.groupBy("selected_ident", "callsign")
            .agg(bool_or(col("direction") == ENTRANCE))
            .toDF("board", "listed_callsign", "has_entered")
        )
        join_condition = (col("selected_ident") == col("board")) & equal_null(
            "callsign", "listed_callsign"
        )
        status = (
            when(col("has_entered"), "Entered")
            .when(~col("has_entered"), "Exited")
            .otherwise("Neither")
        )
        output_cols = (
            "selected_ident",
            "icao24",
            "callsign",
            "ident",
            "time_position",
            *COORDINATE_COLUMNS,
            status.alias("status"),
        )
        return latest_positions.join(board_callsigns, join_condition, "left").select(
            *output_cols, *heading_arrow("true_track")
        )

    def summary(self, aircraft: DataFrame) -> DataFrame:
        """Return each region's anchor time and row counts per view. `aircraft` is the result of `aircraft()`."""

        def tag_rows(view: DataFrame, metric_name: Column) -> DataFrame:
            return view.select("selected_ident", metric_name.alias("item"))

        counts = [count_if(col("item") == name).alias(name) for name in SUMMARY_COUNTS]
        return (
            tag_rows(self._scope, lit("related_count"))
            .union(tag_rows(self._active, lit("active_count")))
            .union(tag_rows(self._handovers, concat("direction", lit("s"))))
            .union(tag_rows(aircraft, lower("status")))
            .unionByName(self._anchors, allowMissingColumns=True)
            .groupBy("selected_ident")
            .agg(F.max("anchor_time").alias("anchor_time"), *counts)
        )

    @cached_property
    def _positions(self) -> DataFrame:
        return _filter_by_periods(self._all_positions, self._position_periods).filter(
            "NOT on_ground"
        )

    @cached_property
    def _anchors(self) -> DataFrame:
        return self._scope.filter("ident = selected_ident").drop("ident")

    @cached_property
    def _handovers(self) -> DataFrame:
        anchors = broadcast_if_small(self._anchors, self._scope_bytes)
        return materialize(
            explode_handovers(self._transitions)
            .join(anchors, "selected_ident")
            .filter(self._is_recent)
        )

    @cached_property
    def _active(self) -> DataFrame:
        self_pairs = self._anchors.selectExpr(
            "selected_ident", "selected_ident AS ident"
        )
        return self_pairs.union(
            self._handovers.select("selected_ident", "other_ident")
        ).distinct()

    def _board(self, direction: str, other_name: str) -> DataFrame:
        """Rank handovers newest first, using the full timestamp so that a window spanning midnight stays in order."""
        handovers = self._handovers.filter(col("direction") == direction)
        return with_rank(
            handovers,
            "board_rank",
            -col("time_position"),
            ["selected_ident"],
            few_values=True,
        ).select(
            "selected_ident",
            "board_rank",
            "callsign",
            time_of_day("time_position").alias(f"{direction}_time"),
            col("other_ident").alias(other_name),
        )


def window_start(window_seconds: int) -> Column:
    """Return the inclusive start, in epoch seconds, of the window that ends at `anchor_time`."""
    return coalesce(try_subtract("anchor_time", lit(window_seconds)), "anchor_time")


def _filter_by_periods(
    source: DataFrame | Callable[[Column], DataFrame], periods: list[str]
) -> DataFrame:
    """Filter to rows in any period, given as inclusive "start end" seconds. Literal bounds allow predicate pushdown."""

    def build_range_filter(column: str, bound_to_sql: Callable[[str], str]) -> Column:
        ranges = (
            " AND ".join(bound_to_sql(f"bigint({bound})") for bound in period.split())
            for period in periods
        )
        return expr(
            " OR ".join(f"{column} BETWEEN {bounds}" for bounds in ranges) or "false"
        )

    time_filter = build_range_filter("time_position", str)
    if not isinstance(source, DataFrame):
        return source(time_filter)
    return source.filter(
        time_filter & build_range_filter(FIX_DAY, day_of)
        if FIX_DAY in source.columns
        else time_filter
    )
