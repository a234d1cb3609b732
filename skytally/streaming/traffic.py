"""Streaming traffic aggregates: aircraft per sliding window and the cruising density grid.

Both jobs maintain running totals and a state table of the rows already counted. Each batch is joined to that state
by key and only the delta is applied to the totals, so late reports cost no more than on-time ones. The totals are
written first because the delta can only be computed against the state from before the batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from skytally.functions.columns import explode_records, make_struct
from skytally.functions.epochs import utc_timestamp
from skytally.functions.hexagons import HEXAGON_KEY, HexGrid
from skytally.ingest.reports import POLLED_BOX
from skytally.regions.airspace import Airspace
from skytally.regions.catalog import all_inside_regions
from skytally.schemas import COORDINATE_COLUMNS, REPORT_KEY
from skytally.sources.keyed_table import TableLayout, day_of, day_of_timestamp
from skytally.streaming.arrivals import UpsertBatch, compute_updated_totals
from skytally.streaming.live_job import StreamingJob
from skytally.traffic.density import is_cruising, with_centres

WINDOW_LENGTH = "5 minutes"
WINDOW_STEP = "1 minute"
POLLED_GRID = HexGrid.covering(*POLLED_BOX)

SIGHTINGS = TableLayout(
    columns="ident string, window_start timestamp_ntz, icao24 string",
    key=("ident", "window_start", "icao24"),
    day_rule=day_of_timestamp("window_start"),
    day_column="window_day",
)
WINDOWS = TableLayout(
    columns="ident string, window_start timestamp_ntz, aircraft bigint, newest_fix bigint",
    key=("ident", "window_start"),
    day_rule=day_of_timestamp("window_start"),
    day_column="window_day",
)
# The latest version of each report with its hexagon, which is null if the report is not counted.
BINNED_REPORTS = TableLayout(
    columns="icao24 string, last_contact bigint, ingest_seq bigint, hexagon struct<lattice int, i int, j int>",
    key=REPORT_KEY,
    version=("ingest_seq",),
    day_rule=day_of("last_contact"),
    day_column="contact_day",
)
HEXAGON_COUNTS = TableLayout(
    columns="lattice int, i int, j int, reports bigint", key=HEXAGON_KEY
)


class SlidingActivity(StreamingJob):
    """Counts distinct airborne aircraft per region over five-minute windows that slide every minute."""

    reads = ("icao24", "time_position", *COORDINATE_COLUMNS, "on_ground")

    def __init__(self, spark: SparkSession, folder: str, airspace: Airspace):
        super().__init__(spark, folder)
        self._airspace = airspace
        self._sightings = self._table("sightings", SIGHTINGS)
        self._windows = self._table("windows", WINDOWS)

    def apply(self, batch_df: DataFrame, batch_id: str | None = None) -> None:
        sightings = UpsertBatch(self._sightings_in(batch_df), SIGHTINGS)
        stored = self._sightings.read(
            sightings.days, matching=sightings.keys()
        ).withColumn("is_known", lit(True))
        deltas = sightings.rows.join(stored, list(SIGHTINGS.key), "left").select(
            *WINDOWS.key,
            isnull("is_known").cast("bigint").alias("aircraft"),
            "newest_fix"
        )
        aggs = [
            F.sum("aircraft").alias("aircraft"),
            F.max("newest_fix").alias("newest_fix"),
        ]
        self._windows.upsert(
            compute_updated_totals(
                self._windows.read(sightings.days), deltas, WINDOWS, aggs
            ),
            batch_id,
        )
        self._sightings.upsert(sightings.rows, batch_id)

    def result(self) -> DataFrame:
        return self._windows.read()

    def _sightings_in(self, reports: DataFrame) -> DataFrame:
        window = F.window(utc_timestamp("time_position"), WINDOW_LENGTH, WINDOW_STEP)
        return (
            self._airspace.enrich(reports.filter("NOT on_ground"))
            .filter(all_inside_regions("ident"))
            .groupBy("ident", window["start"].alias("window_start"), "icao24")
            .agg(F.max("time_position").alias("newest_fix"))
        )


class CruisingGrid(StreamingJob):
    """Counts cruising reports per hexagon in the polled bounding box. Corrections move or retract earlier counts."""

    reads = ("ingest_seq", *REPORT_KEY, *COORDINATE_COLUMNS, "geo_altitude")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._placed = self._table("placed", BINNED_REPORTS)
        self._counts = self._table("grid", HEXAGON_COUNTS)

    def apply(self, batch_df: DataFrame, batch_id: str | None = None) -> None:
        hexagon = when(
            is_cruising() & POLLED_BOX.holds_report(), POLLED_GRID.hexagon()
        ).alias("hexagon")
        binned = UpsertBatch(
            BINNED_REPORTS.newest(batch_df.select(*REPORT_KEY, "ingest_seq", hexagon)),
            BINNED_REPORTS,
        )
        stored = self._placed.read(binned.days, matching=binned.keys())
        increment = make_struct(hexagon="hexagon", reports=lit(1))
        retraction = make_struct(hexagon="was_in", reports=lit(-1))
        deltas = (
            binned.rows.join(
                stored.toDF(*REPORT_KEY, "earlier_seq", "was_in"),
                list(REPORT_KEY),
                "left",
            )
            .filter("earlier_seq IS NULL OR earlier_seq < ingest_seq")
            .select(explode_records(increment, retraction))
            .filter("hexagon IS NOT NULL")
            .select("hexagon.*", "reports")
        )
        new_counts = compute_updated_totals(
            self._counts.read(),
            deltas,
            HEXAGON_COUNTS,
            [F.sum("reports").alias("reports")],
        )
        self._counts.upsert(
            new_counts.withColumn("withdrawn", col("reports") == 0), batch_id
        )
        self._placed.upsert(binned.rows, batch_id)

    def result(self) -> DataFrame:
        return with_centres(self._counts.read(), POLLED_GRID)
