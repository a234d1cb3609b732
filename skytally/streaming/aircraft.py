"""Per-aircraft streaming tables: latest positions and contact sessions."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    collect_list,
    count,
    date_diff,
    explode,
    expr,
    isnull,
    make_interval,
    session_window,
    struct,
    timestamp_seconds,
    when,
)

from skytally.functions.epochs import period_index
from skytally.operators.reuse import materialize
from skytally.regions.airspace import Airspace
from skytally.schemas import COORDINATE_COLUMNS, REPORT_KEY
from skytally.sources.keyed_table import TableLayout, day_of
from skytally.streaming.arrivals import UpsertBatch
from skytally.streaming.live_job import StreamingJob

# An aircraft with no reports for longer than this gap is out of contact.
SESSION_GAP_SECONDS = 300

LATEST_REPORTS = TableLayout(
    columns="ingest_seq bigint, icao24 string, last_contact bigint, callsign string, time_position bigint, "
    "longitude double, latitude double, on_ground boolean, ident string",
    key=("icao24",),
    version=("last_contact", "ingest_seq"),
)
SESSIONS = TableLayout(
    columns="icao24 string, first_contact bigint, final_contact bigint, reports bigint, "
    "final_report struct<last_contact bigint, ingest_seq bigint, on_ground boolean>",
    key=("icao24", "final_contact"),
    day_rule=day_of("final_contact"),
    day_column="final_day",
)
# For each day partition of `SESSIONS`, an upper bound on how many days earlier its sessions started.
SESSION_LOOKBACK = TableLayout(
    columns="final_day string, days_back int",
    key=("final_day",),
    version=("days_back",),
)


class LatestPositions(StreamingJob):
    """Maintains each aircraft's latest report and region. A late, older report never overwrites a newer one."""

    reads = (
        "ingest_seq",
        *REPORT_KEY,
        "callsign",
        "time_position",
        *COORDINATE_COLUMNS,
        "on_ground",
    )

    def __init__(self, spark: SparkSession, folder: str, airspace: Airspace):
        super().__init__(spark, folder)
        self._airspace = airspace
        self._latest = self._table("latest", LATEST_REPORTS)

    def apply(self, batch_df: DataFrame, batch_id: str | None = None) -> None:
        self._latest.upsert(
            self._airspace.label(LATEST_REPORTS.newest(batch_df)), batch_id
        )

    def result(self) -> DataFrame:
        latest = self._latest.read().drop("ingest_seq")
        return latest.withColumn("is_live", _is_in_contact(latest, "last_contact"))


class ContactSessions(StreamingJob):
    """Sessionizes reports per aircraft. A session is still `open`, or ended as `landed` or `lost` while airborne."""

    reads = ("ingest_seq", *REPORT_KEY, "on_ground")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._sessions = self._table("sessions", SESSIONS)
        self._reach = self._table("reach", SESSION_LOOKBACK)

    def apply(self, batch_df: DataFrame, batch_id: str | None = None) -> None:
        partial_sessions = UpsertBatch(_preaggregate_sessions(batch_df), SESSIONS)
        if not partial_sessions.days:
            return
        stored = self._sessions.read(
            self._days_near(partial_sessions.days),
            matching=partial_sessions.keys("icao24"),
        )
        merged = materialize(_merge_sessions(stored, partial_sessions.rows))
        days_back = F.max(
            date_diff(expr(SESSIONS.day_rule), expr(day_of("first_contact")))
        )
        # Write the lookback first: if the next write fails, an overestimated lookback only costs time.
        self._reach.upsert(
            merged.groupBy(SESSIONS.day().alias("final_day")).agg(
                days_back.alias("days_back")
            ),
            batch_id,
        )
        self._sessions.upsert(merged, batch_id)

    def _days_near(self, batch_days: list[str]) -> list[str]:
        """Return the stored day partitions that may contain sessions within one day of any of `batch_days`."""
        lookback_by_day = (
            dict(self._reach.read().collect()) if self._sessions.commits else {}
        )

        def may_overlap(day: str, batch_day: str) -> bool:
            days_later = (date.fromisoformat(day) - date.fromisoformat(batch_day)).days
            return -1 <= days_later <= lookback_by_day.get(day, days_later) + 1

        return [
            day
            for day in self._sessions.commits
            if any(may_overlap(day, batch_day) for batch_day in batch_days)
        ]

    def result(self) -> DataFrame:
        sessions = self._sessions.read()
        status = (
            when(_is_in_contact(sessions, "final_contact"), "open")
            .when(col("final_report.on_ground"), "landed")
            .otherwise("lost")
        )
        return sessions.withColumn("ending", status).drop("final_report")


def _is_in_contact(df: DataFrame, contact_col: str) -> Column:
    return col(contact_col) >= df.agg(F.max(contact_col)).scalar() - SESSION_GAP_SECONDS


def _preaggregate_sessions(reports: DataFrame) -> DataFrame:
    """Aggregate reports into partial sessions, using time buckets as long as the session gap.

    An aircraft's reports in one bucket always share a session, so they can be combined before any shuffle.
    This leaves at most 288 rows per aircraft per day.
    """
    return (
        reports.groupBy(
            "icao24", period_index("last_contact", SESSION_GAP_SECONDS).alias("period")
        )
        .agg(
            F.min("last_contact").alias("first_contact"),
            F.max("last_contact").alias("final_contact"),
            count("*").alias("reports"),
            F.max(struct("last_contact", "ingest_seq", "on_ground")).alias(
                "final_report"
            ),
        )
        .drop("period")
    )


def _merge_sessions(stored: DataFrame, partial_sessions: DataFrame) -> DataFrame:
    """Return new, extended and merged sessions, plus tombstones for the stored sessions they supersede."""
    # The extra half second keeps reports exactly `SESSION_GAP_SECONDS` apart in the same session.
    gap_duration = make_interval(
        secs=col("final_contact") - col("first_contact") + (SESSION_GAP_SECONDS + 0.5)
    )
    new_end = col("final_report.last_contact")
    return (
        stored.withColumn("stored_end", col("final_contact"))
        .unionByName(partial_sessions, allowMissingColumns=True)
        .groupBy(
            "icao24", session_window(timestamp_seconds("first_contact"), gap_duration)
        )
        .agg(
            F.min("first_contact").alias("first_contact"),
            F.sum("reports").alias("reports"),
            F.max("final_report").alias("final_report"),
            collect_list("stored_end").alias("absorbed"),
            bool_or(isnull("stored_end")).alias("has_burst"),
        )
        .filter("has_burst")
        .withColumn("final_contact", explode(array_union("absorbed", array(new_end))))
        .withColumn("withdrawn", col("final_contact") != new_end)
    )
