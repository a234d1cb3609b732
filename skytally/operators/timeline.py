"""Skew-resistant lag/lead and sessionization over each entity's timeline.

A plain window partitioned by aircraft sends all rows of the busiest one to a single task. Instead, each timeline
is split into slices of a few hours that are sorted independently. Only the boundary rows, a few per slice, go
through a second, small window. The results match those of the plain window.

The time column may stop updating while the first tiebreaker, also an epoch, advances for weeks. These stale rows
would all land in one slice, so they are first sliced by the tiebreaker, and only their boundary rows are
processed with the other rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    explode,
    lag,
    lead,
    lit,
    sequence,
    try_add,
    try_subtract,
    when,
    xxhash64,
)

from skytally.functions.columns import ColumnOrName
from skytally.functions.epochs import HOUR, period_index
from skytally.operators.latest import latest_per_key
from skytally.operators.reuse import materialize

_MIN_SLICE_SENTINEL = -(2**62)
# Up to this many stale rows cause no significant skew, even if they all land in one slice.
STALE_ROW_THRESHOLD = 10_000
_RARELY_STALE = "rarely_stale"


@dataclass(frozen=True)
class Timeline:
    """Orders each `entity`'s rows by `time` (epoch seconds, nulls first), then by the tiebreakers in `ties`.

    With `one_per_instant`, an entity's rows are deduplicated by time, keeping the last. Methods add lag values
    as `previous_<column>` for the columns in `before`, and lead values as `next_<column>` for those in `after`.
    """

    entity: tuple[str, ...]
    time: str
    ties: tuple[str, ...] = ()
    one_per_instant: bool = False
    slice_seconds: int = 6 * HOUR

    @property
    def run_key(self) -> tuple[str, ...]:
        """The grouping key that merges the output of `run_pieces` into whole runs without another shuffle."""
        return (*self.entity, "_lane", "run_start")

    def slice_number(self) -> Column:
        """Return the slice index. Rows with a null time sort first and are sliced by the first tiebreaker, an epoch."""
        time_slice = self._slice_of(self.time)
        return (
            coalesce(time_slice, self._slice_of(self.ties[0]) + _MIN_SLICE_SENTINEL)
            if self.ties
            else time_slice
        )

    def vouch_for(self, df: DataFrame, source: DataFrame) -> DataFrame:
        """Flag `df` to skip the extra scan that separates stale rows, if its `source` contains few of them.

        The flag is stored in the time column's metadata. It affects query plans, never results.
        """
        has_few_stale_rows = (
            source.filter(self._is_stale()).count() <= STALE_ROW_THRESHOLD
        )
        return (
            df.withMetadata(self.time, {_RARELY_STALE: True})
            if has_few_stale_rows
            else df
        )

    def neighbours(
        self, df: DataFrame, before: Sequence[str] = (), after: Sequence[str] = ()
    ) -> DataFrame:
        """Add lag and lead values to every row, regardless of the time gap between rows."""
        marked = self._neighbours_in_slice(df, before, after)
        boundary_rows = self._mend_at_cuts(
            marked.filter("_opens OR _closes"), self._window(), before, after
        )
        return (
            marked.filter("NOT (_opens OR _closes)")
            .unionByName(boundary_rows)
            .drop("_slice", "_opens", "_closes")
        )

    def steps_where(
        self,
        df: DataFrame,
        condition: Column,
        before: Sequence[str] = (),
        after: Sequence[str] = (),
    ) -> DataFrame:
        """Compute `neighbours(...).where(condition)` in one pass over the slices, for a highly selective condition."""
        is_boundary = col("_opens") | col("_closes")
        candidates = self._neighbours_in_slice(df, before, after).filter(
            is_boundary | condition
        )
        # Interior rows are already final and stay partitioned by slice. Only boundary rows share the null partition.
        window = self._window(when(~is_boundary, col("_slice")))
        return (
            self._mend_at_cuts(candidates, window, before, after)
            .filter(condition)
            .drop("_slice", "_opens", "_closes")
        )

    def near_neighbours(
        self,
        df: DataFrame,
        max_gap: int,
        before: Sequence[str] = (),
        after: Sequence[str] = (),
    ) -> DataFrame:
        """Like `neighbours` for rows with a non-null time, but neighbours over `max_gap` seconds away yield null.

        No second window is needed, because rows near a boundary are replicated into the adjacent slice.
        """
        return self._near_neighbours(df, max_gap, before, after).drop("_slice")

    def run_pieces(
        self,
        df: DataFrame,
        state_col: str,
        max_gap: int,
        agg_exprs: Sequence[Column] = (),
        by: Sequence[str] = (),
        before: Sequence[str] = (),
        after: Sequence[str] = (),
    ) -> DataFrame:
        """Partially aggregate runs: maximal sequences of equal, non-null `state_col` with no gap over `max_gap`.

        Each run yields one row per slice and value of `by`, with `run_start`, `first_time`, `last_time`,
        `row_count` and the `agg_exprs`. These may reference the `near_neighbours` columns and `begins`, which is
        true on a run's first row. Group the result by `run_key` to finish the aggregation.
        """
        partial_aggs = (
            self._mark_runs(df, state_col, max_gap, before, after)
            .groupBy(*self.entity, "_slice", "run_start", state_col, *by)
            .agg(
                F.min(self.time).alias("first_time"),
                F.max(self.time).alias("last_time"),
                count("*").alias("row_count"),
                *agg_exprs,
            )
        )
        # Runs contained in one slice stay partitioned by slice. The rest share the entity's null `_lane` partition.
        ends_in_slice = col("run_start") < F.max("run_start").over(
            Window.partitionBy(*self.entity, "_slice")
        )
        lane_window = Window.partitionBy(*self.entity, "_lane").orderBy("first_time")
        with_lane = partial_aggs.withColumn("_lane", when(ends_in_slice, col("_slice")))
        return with_lane.withColumn("run_start", F.max("run_start").over(lane_window))

    def with_run_start(
        self,
        df: DataFrame,
        state_col: str,
        max_gap: int,
        before: Sequence[str] = (),
        after: Sequence[str] = (),
    ) -> DataFrame:
        """Add `run_start` and `begins` to every row. The rows are materialized, so drop unused columns first."""
        marked = materialize(self._mark_runs(df, state_col, max_gap, before, after))
        slice_key = [*self.entity, "_slice"]
        earlier_slices = (
            Window.partitionBy(*self.entity)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        open_runs = (
            marked.groupBy(*slice_key)
            .agg(F.max("run_start").alias("last_start"))
            .select(
                *slice_key, F.max("last_start").over(earlier_slices).alias("run_start")
            )
        )
        continued = (
            marked.filter("run_start IS NULL")
            .drop("run_start")
            .join(open_runs, slice_key)
        )
        return (
            marked.filter("run_start IS NOT NULL").unionByName(continued).drop("_slice")
        )

    def _neighbours_in_slice(
        self, df: DataFrame, before: Sequence[str], after: Sequence[str]
    ) -> DataFrame:
        """Add lag and lead values within each slice, and flag its first (`_opens`) and last (`_closes`) rows."""
        window = self._window("_slice")
        boundary_flags = {
            "_opens": lag(lit(False), default=True).over(window),
            "_closes": lead(lit(False), default=True).over(window),
        }
        window_cols = (
            boundary_flags | _lag_columns(before, window) | _lead_columns(after, window)
        )
        if self.one_per_instant or not self._may_freeze(df):
            return self._distribute(df, self.slice_number(), window).withColumns(
                window_cols
            )

        stale_slice = xxhash64(self.time, self._slice_of(self.ties[0]))
        stale = self._distribute(
            df.filter(self._is_stale()), stale_slice, window
        ).withColumns(window_cols)
        fresh = df.filter(~self._is_stale()).withColumns(
            dict.fromkeys(boundary_flags, lit(True))
        )
        combined = fresh.unionByName(
            stale.filter("_opens OR _closes"), allowMissingColumns=True
        )
        resolved = self._mend_at_cuts(
            self._distribute(combined, self.slice_number(), window),
            window,
            before,
            after,
        )
        return resolved.withColumns(boundary_flags).unionByName(
            stale.filter("NOT (_opens OR _closes)")
        )

    def _may_freeze(self, df: DataFrame) -> bool:
        return bool(self.ties) and _RARELY_STALE not in df.schema[self.time].metadata

    def _is_stale(self) -> Column:
        return coalesce(
            F.abs(self._slice_of(self.ties[0]) - self._slice_of(self.time)) > 1,
            lit(False),
        )

    @staticmethod
    def _mend_at_cuts(
        df: DataFrame, window: WindowSpec, before: Sequence[str], after: Sequence[str]
    ) -> DataFrame:
        cols_by_flag = {
            "_opens": _lag_columns(before, window),
            "_closes": _lead_columns(after, window),
        }
        return df.withColumns(
            {
                name: when(col(boundary_flag), cross_slice_value).otherwise(col(name))
                for boundary_flag, cols in cols_by_flag.items()
                for name, cross_slice_value in cols.items()
            }
        )

    def _mark_runs(
        self,
        df: DataFrame,
        state_col: str,
        max_gap: int,
        before: Sequence[str],
        after: Sequence[str],
    ) -> DataFrame:
        """Add `begins` and `run_start`, which is null where the run began in an earlier slice."""
        running_window = self._window("_slice").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            self._near_neighbours(df, max_gap, [state_col, *before], after)
            .withColumn("begins", ~equal_null(f"previous_{state_col}", state_col))
            .withColumn(
                "run_start",
                F.max(when(col("begins"), col(self.time))).over(running_window),
            )
        )

    def _near_neighbours(
        self, df: DataFrame, max_gap: int, before: Sequence[str], after: Sequence[str]
    ) -> DataFrame:
        time = col(self.time)
        window = self._window("_slice")
        first_slice = last_slice = row_slice = self._slice_of(time)
        window_cols = {}
        if before:
            last_slice = coalesce(
                self._slice_of(try_add(time, lit(max_gap))), row_slice
            )
            within_gap = try_subtract(time, lag(time).over(window)) <= max_gap
            window_cols |= {
                name: when(within_gap, value)
                for name, value in _lag_columns(before, window).items()
            }
        if after:
            first_slice = coalesce(
                self._slice_of(try_subtract(time, lit(max_gap))), row_slice
            )
            within_gap = try_subtract(lead(time).over(window), time) <= max_gap
            window_cols |= {
                name: when(within_gap, value)
                for name, value in _lead_columns(after, window).items()
            }
        replicated = self._distribute(
            df, explode(sequence(first_slice, last_slice)), window
        )
        return replicated.withColumns(window_cols).filter(col("_slice") == row_slice)

    def _distribute(
        self, df: DataFrame, slice_expr: Column, window: WindowSpec
    ) -> DataFrame:
        if self.one_per_instant and self._may_freeze(df):
            latest_stale = latest_per_key(
                df.filter(self._is_stale()), [*self.entity, self.time], self.ties
            )
            df = df.filter(~self._is_stale()).unionByName(latest_stale)
        # Repartition explicitly, or the window could reuse an existing partitioning by entity alone.
        sliced = df.withColumn("_slice", slice_expr).repartition(*self.entity, "_slice")
        if not self.one_per_instant:
            return sliced
        is_duplicate = equal_null(lead(self.time).over(window), self.time)
        return (
            sliced.withColumn("_repeated", is_duplicate)
            .filter("NOT _repeated")
            .drop("_repeated")
        )

    def _slice_of(self, epoch: ColumnOrName) -> Column:
        return period_index(epoch, self.slice_seconds)

    def _window(self, *extra_partition_cols: ColumnOrName) -> WindowSpec:
        return Window.partitionBy(*self.entity, *extra_partition_cols).orderBy(
            self.time, *self.ties
        )


def _lag_columns(names: Sequence[str], window: WindowSpec) -> dict[str, Column]:
    return {f"previous_{name}": lag(name).over(window) for name in names}


def _lead_columns(names: Sequence[str], window: WindowSpec) -> dict[str, Column]:
    return {f"next_{name}": lead(name).over(window) for name in names}
