"""Filter the typed report log and deduplicate it to the current state."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, octet_length

from skytally.operators.latest import latest_per_key
from skytally.operators.reuse import (
    broadcast_if_small,
    materialize_with_metrics,
    total_bytes,
)
from skytally.operators.timeline import Timeline
from skytally.schemas import REPORT_KEY

# Reports with a null `time_position` sort first.
REPORT_ORDER = Timeline(("icao24",), "time_position", ties=("last_contact",))


class BoundingBox(NamedTuple):
    west: float
    east: float
    south: float
    north: float

    def holds_report(self) -> Column:
        """Return a predicate for reports inside the box, bounds inclusive. Null coordinates never match."""
        return col("longitude").between(self.west, self.east) & col("latitude").between(
            self.south, self.north
        )


# Bounding box of the contiguous United States, as used in feed requests.
POLLED_BOX = BoundingBox(west=-125.0, east=-66.9, south=24.5, north=49.0)


def has_coordinates() -> Column:
    return expr("longitude IS NOT NULL AND latitude IS NOT NULL")


def filter_by_box(reports: DataFrame, bbox: BoundingBox = POLLED_BOX) -> DataFrame:
    return reports.filter(bbox.holds_report())


def deduplicate_reports(report_log: DataFrame) -> DataFrame:
    """Return the last ingested report per aircraft and contact time. The entire row wins, including its nulls."""
    return latest_per_key(report_log, REPORT_KEY, ["ingest_seq"])


def deduplicate_reports_where(report_log: DataFrame, condition: Column) -> DataFrame:
    """Compute `deduplicate_reports(report_log).where(condition)`, deduplicating only keys with a matching row."""
    keys, metrics = materialize_with_metrics(
        report_log.filter(condition).select(*REPORT_KEY),
        first=F.min("last_contact"),
        size_bytes=total_bytes(octet_length("icao24")),
    )
    pruned_log = report_log.filter(col("last_contact") >= lit(metrics["first"]))
    candidates = pruned_log.join(
        broadcast_if_small(keys, metrics["size_bytes"]), list(REPORT_KEY), "left_semi"
    )
    return deduplicate_reports(candidates).filter(condition)
