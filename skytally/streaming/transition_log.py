"""Incrementally maintain a transition log that stays exact under late and corrected reports.

A batch never rescans an aircraft's full history. Each track is split into segments of a few hours (the `stretch`
column), and a small table stores their endpoints: the first and last report. A batch is applied to a sparse track:

1. A segment is affected if it receives a new report or if one of its reports may be replaced.
2. The sparse track holds all reports of the affected segments, and only the endpoints of adjacent segments.
3. Transitions are computed on the sparse track before and after the batch, and the diff is upserted into the log.
   Spurious transitions between unaffected reports are identical in both versions and cancel out.
"""

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_set,
    desc,
    equal_null,
    explode,
    expr,
    flatten,
    inline,
    isnull,
    lit,
    octet_length,
    row_number,
    sort_array,
    struct,
    when,
)

from skytally import schemas
from skytally.functions.epochs import DAY, period_index
from skytally.ingest.reports import REPORT_ORDER
from skytally.operators.latest import hot_key_hashes, deduplicate_hot_keys
from skytally.operators.reuse import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    total_bytes,
)
from skytally.regions.airspace import Airspace
from skytally.schemas import COORDINATE_COLUMNS, REPORT_KEY
from skytally.sources.keyed_table import TableLayout, day_of
from skytally.streaming.arrivals import UpsertBatch
from skytally.streaming.live_job import StreamingJob
from skytally.traffic.transitions import POSITION_ORDER, find_transitions

# Fields follow the track sort order, so the min and max of this struct are a segment's endpoints.
_REPORT_FIELDS = {
    "time_position": "bigint",
    "last_contact": "bigint",
    "arrival": "array<bigint>",
    "callsign": "string",
    "idents": "array<string>",
}
_REPORT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _REPORT_FIELDS.items()
)

# Values of the sparse track's `origin` column: incoming batch, stored report or segment endpoint.
_ARRIVED = "arrived"
_STORED = "stored"
_END = "end"

LABELLED_REPORTS = TableLayout(
    columns=f"icao24 string, {_REPORT_SCHEMA}",
    key=REPORT_KEY,
    version=("arrival",),
    day_rule=day_of("last_contact"),
    day_column="contact_day",
)
TRACK_SEGMENTS = TableLayout(
    columns=f"icao24 string, stretch bigint, ends array<struct<{_REPORT_SCHEMA}>>, contact_days array<string>",
    key=("icao24", "stretch"),
    day_rule=f"stretch div {DAY // REPORT_ORDER.slice_seconds}",
    day_column="track_day",
)
# Index of each aircraft's day partitions in `TRACK_SEGMENTS`, used to find adjacent segments without a scan.
OCCUPIED_DAYS = TableLayout(
    columns="icao24 string, days array<bigint>", key=("icao24",)
)
TRANSITION_LOG = TableLayout(
    columns=schemas.TRANSITIONS,
    key=(*REPORT_KEY, "ident_new"),
    day_rule=day_of("last_contact"),
    day_column="contact_day",
)


class _BatchScope(NamedTuple):
    """The segments and day partitions a batch affects, and the latest contact time of any report it may replace.

    `near_days` extends `days` with each aircraft's nearest earlier and later days that contain data.
    """

    stretches: DataFrame
    days: list[str]
    near_days: list[str]
    last_replaceable: int | None


class TransitionLog(StreamingJob):
    """Streaming job whose result after each batch equals `find_transitions` over all deduplicated reports so far."""

    reads = (
        "ingest_seq",
        *REPORT_KEY,
        "callsign",
        "time_position",
        *COORDINATE_COLUMNS,
    )

    def __init__(self, spark: SparkSession, folder: str, airspace: Airspace):
        super().__init__(spark, folder)
        self._airspace = airspace
        self._reports = self._table("reports", LABELLED_REPORTS)
        self._stretches = self._table("stretches", TRACK_SEGMENTS)
        self._occupied = self._table("occupied_days", OCCUPIED_DAYS)
        self.transitions = self._table("transitions", TRANSITION_LOG)

    def apply(self, rows: DataFrame, batch: str | None = None) -> None:
        """Process a batch of rows from the report log."""
        self.update(rows, ["ingest_seq"], batch)

    def result(self) -> DataFrame:
        return self.transitions.read()

    def update(
        self, reports: DataFrame, arrival_order: Sequence[str], batch: str | None = None
    ) -> None:
        """Upsert reports and update the log, keeping the latest report per key by the `arrival_order` columns."""
        incoming = self._arrivals(
            reports.withColumn("arrival", array(*arrival_order).cast("array<bigint>"))
        )
        scope = self._touched(incoming)
        sparse_tracks = self._skeleton(incoming, scope)
        # Write the log first: until the other tables are updated, a retry computes the same diff.
        self.transitions.upsert(_compute_log_changes(sparse_tracks), batch)
        self._stretches.upsert(_compute_updated_segments(sparse_tracks), batch)
        self._occupied.upsert(self._occupied_days(incoming, scope.days), batch)
        self._reports.upsert(LABELLED_REPORTS.as_gathered(incoming.rows), batch)

    def _arrivals(self, reports: DataFrame) -> UpsertBatch:
        """Return the latest report per key with its region labels, partitioned by day and aircraft.

        This partitioning avoids another shuffle on write and lets each task pre-aggregate its segments map-side.
        """
        hot_keys = reports.agg(hot_key_hashes(REPORT_KEY)).first()[0]
        partitioned = LABELLED_REPORTS.gather(
            deduplicate_hot_keys(
                reports, REPORT_KEY, LABELLED_REPORTS.version, hot_keys
            )
        )
        labelled = self._airspace.label_all(LABELLED_REPORTS.newest(partitioned))
        return UpsertBatch(labelled.select("icao24", *_REPORT_FIELDS), LABELLED_REPORTS)

    def _touched(self, incoming: UpsertBatch) -> _BatchScope:
        replaceable = self._reports.read(incoming.days, matching=incoming.keys())
        segments = (
            replaceable.withColumn("replaceable", col("last_contact"))
            .unionByName(incoming.rows, allowMissingColumns=True)
            .groupBy("icao24", REPORT_ORDER.slice_number().alias("stretch"))
            .agg(F.max("replaceable").alias("replaceable"))
        )
        day = expr(TRACK_SEGMENTS.day_rule)
        affected_segments, metrics = materialize_with_metrics(
            segments.join(
                self._occupied.read(matching=incoming.keys("icao24")), "icao24", "left"
            ).select(
                *TRACK_SEGMENTS.key,
                "replaceable",
                day.alias("own"),
                array_max(F.filter("days", lambda other_day: other_day < day)).alias(
                    "before"
                ),
                array_min(F.filter("days", lambda other_day: other_day > day)).alias(
                    "after"
                ),
            ),
            last_replaceable=F.max("replaceable"),
            **{
                name: collect_set(col(name).cast("string"))
                for name in ("own", "before", "after")
            },
        )
        return _BatchScope(
            stretches=affected_segments.select(
                *TRACK_SEGMENTS.key, lit(True).alias("touched")
            ),
            days=metrics["own"],
            near_days=metrics["own"] + metrics["before"] + metrics["after"],
            last_replaceable=metrics["last_replaceable"],
        )

    def _occupied_days(
        self, incoming: UpsertBatch, affected_days: list[str]
    ) -> DataFrame:
        """Return the day index for the batch's aircraft, with affected days refreshed from the stored segments."""
        aircraft = incoming.keys("icao24")
        indexed_days = self._occupied.read(matching=aircraft).select(
            "icao24", explode("days").alias("own")
        )
        stored_days = self._stretches.read(affected_days, matching=aircraft).select(
            "icao24", expr(TRACK_SEGMENTS.day_rule)
        )
        merged_days = indexed_days.filter(
            ~col("own").cast("string").isin(affected_days)
        ).union(stored_days)
        return merged_days.groupBy("icao24").agg(collect_set("own").alias("days"))

    def _skeleton(self, incoming: UpsertBatch, scope: _BatchScope) -> DataFrame:
        """Build the sparse tracks, with each report's `origin` and whether it `is_current` after the batch."""
        new_reports = incoming.rows.withColumn("origin", lit(_ARRIVED))
        if not self._reports.commits:
            return new_reports.withColumn("is_current", lit(True))
        stored = self._surroundings(
            incoming, self._stretches_near(incoming, scope.stretches, scope.near_days)
        )
        # A report later than all replaceable ones has no stored duplicate, so it skips the deduplication shuffle.
        needs_dedup = coalesce(
            col("last_contact") <= lit(scope.last_replaceable), isnull("last_contact")
        )
        inserts = new_reports.filter(~needs_dedup).withColumn("is_current", lit(True))
        return materialize(
            _mark_current(
                stored.unionByName(new_reports.filter(needs_dedup))
            ).unionByName(inserts)
        )

    def _surroundings(
        self, incoming: UpsertBatch, nearby_segments: DataFrame
    ) -> DataFrame:
        """Return the stored reports of the affected segments and the endpoints of adjacent segments."""
        segments, metrics = materialize_with_metrics(
            nearby_segments,
            days=flatten(collect_set(when(col("touched"), col("contact_days")))),
            key_bytes=total_bytes(octet_length("icao24")),
        )
        affected_keys = broadcast_if_small(
            segments.filter("touched").select(*TRACK_SEGMENTS.key), metrics["key_bytes"]
        )
        days = {*metrics["days"], *incoming.days}
        # The semi join already drops other aircraft. Filtering on read only helps when commits must be merged.
        has_multiple_commits = any(
            len(self._reports.commits.get(day, ())) > 1 for day in days
        )
        affected_reports = (
            self._reports.read(
                days, matching=incoming.keys("icao24") if has_multiple_commits else None
            )
            .withColumn("stretch", REPORT_ORDER.slice_number())
            .join(affected_keys, list(TRACK_SEGMENTS.key), "left_semi")
            .select("icao24", *_REPORT_FIELDS, lit(_STORED).alias("origin"))
        )
        endpoints = segments.filter("touched IS NULL").select(
            "icao24", inline("ends"), lit(_END).alias("origin")
        )
        return affected_reports.unionByName(endpoints)

    def _stretches_near(
        self, incoming: UpsertBatch, affected_segments: DataFrame, near_days: list[str]
    ) -> DataFrame:
        neighbour_window = (
            Window.partitionBy("icao24").orderBy("stretch").rowsBetween(-1, 1)
        )
        return (
            self._stretches.read(near_days, matching=incoming.keys("icao24"))
            .join(affected_segments, list(TRACK_SEGMENTS.key), "full")
            .withColumn("needed", bool_or("touched").over(neighbour_window))
            .filter("needed")
        )


def _mark_current(reports: DataFrame) -> DataFrame:
    """Flag the latest report per key as `is_current`.

    Repartition by aircraft and contact time bucket, since shuffling by report key would lose track locality.
    """
    newest_first = Window.partitionBy("icao24", "_slice", "last_contact").orderBy(
        desc("arrival"), "origin"
    )
    return (
        reports.withColumn(
            "_slice", period_index("last_contact", REPORT_ORDER.slice_seconds)
        )
        .repartition("icao24", "_slice")
        .withColumn("is_current", row_number().over(newest_first) == 1)
        .drop("_slice")
    )


def _compute_log_changes(sparse_tracks: DataFrame) -> DataFrame:
    """Return the transitions the batch inserts or updates, and tombstones for those it deletes."""
    is_after = col("is_after")
    versions = array_compact(
        array(when(col("origin") != _ARRIVED, False), when(col("is_current"), True))
    )
    positions = sparse_tracks.withColumn("is_after", explode(versions)).withColumn(
        "ident", explode("idents")
    )
    details = struct("ident_prev", "callsign", "time_position", "datetime")
    return (
        find_transitions(
            positions, order=replace(POSITION_ORDER, entity=("icao24", "is_after"))
        )
        .groupBy(*TRANSITION_LOG.key)
        .agg(
            F.max(when(~is_after, details)).alias("before"),
            F.max(when(is_after, details)).alias("after"),
        )
        .filter(~equal_null("before", "after"))
        .select(*TRANSITION_LOG.key, "after.*", isnull("after").alias("withdrawn"))
    )


def _compute_updated_segments(sparse_tracks: DataFrame) -> DataFrame:
    """Recompute the affected segments after the batch, with tombstones for those that have no reports left."""
    is_current = col("is_current")
    report = when(is_current, struct(*_REPORT_FIELDS))
    return (
        sparse_tracks.filter(col("origin") != _END)
        .groupBy("icao24", REPORT_ORDER.slice_number().alias("stretch"))
        .agg(
            array_distinct(array(F.min(report), F.max(report))).alias("ends"),
            sort_array(collect_set(when(is_current, LABELLED_REPORTS.day()))).alias(
                "contact_days"
            ),
            (~bool_or(is_current)).alias("withdrawn"),
        )
    )
