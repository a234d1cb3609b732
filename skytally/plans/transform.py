"""The main batch job: label reports, find transitions and compute each region's traffic metrics."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skytally import schemas
from skytally.dashboard.history import region_scopes
from skytally.regions.airspace import Airspace
from skytally.sources.geoparquet import read_geoparquet, write_geoparquet
from skytally.sources.tables import (
    FIX_DAY,
    rebalance_by_fix_day,
    read_with_schema,
    with_fix_day,
    write_with_metrics,
    write_output,
)
from skytally.traffic.rates import Flows, observed_hours
from skytally.traffic.transitions import find_transitions

log = logging.getLogger(__name__)

POSITIONS = "positions"
TRANSITIONS = "transitions"
REGION_METRICS = "region_metrics"
REGION_SCOPES = "region_scopes"


def run_transform(
    reports: DataFrame, airspace: Airspace, folder: str, keep_exit_only: bool = True
) -> dict[str, int]:
    """Overwrite the three outputs in `folder` from the current reports, and return their row counts.

    Each step reads the previous step's output, so the reports are labelled only once, and the observed period
    is computed while the positions are written. Positions and transitions are partitioned by fix day, and a
    small fourth table tells the dashboard which partitions to read.
    """
    # Label after the shuffle to avoid shuffling the labels. A broadcast index preserves the partitioning.
    by_day = rebalance_by_fix_day(with_fix_day(reports.select(*schemas.STATE_COLUMNS)))
    # The write must sort by day anyway. Sorting by track too improves compression of the files and the next shuffle.
    enriched = airspace.enrich(by_day).sortWithinPartitions(
        FIX_DAY, "icao24", "time_position"
    )
    positions, position_stats = write_with_metrics(
        enriched, folder, POSITIONS, gathered=True, hours=observed_hours()
    )
    transitions, transition_stats = write_with_metrics(
        with_fix_day(find_transitions(positions)), folder, TRANSITIONS
    )
    write_output(
        region_scopes(positions.filter("NOT on_ground"), transitions),
        folder,
        REGION_SCOPES,
    )
    metrics = Flows(transitions, position_stats["hours"]).region_metrics(
        airspace.regions, keep_exit_only
    )
    region_count = write_geoparquet(metrics, f"{folder}/{REGION_METRICS}")
    log.info("Wrote %d rows to %s/%s", region_count, folder, REGION_METRICS)
    return {
        POSITIONS: position_stats["row_count"],
        TRANSITIONS: transition_stats["row_count"],
        REGION_METRICS: region_count,
    }


@dataclass(frozen=True)
class TransformOutputs:
    """Reads the tables that `run_transform` wrote to a folder."""

    spark: SparkSession
    folder: str

    def positions(self) -> DataFrame:
        return read_with_schema(
            self.spark,
            f"{self.folder}/{POSITIONS}",
            f"{schemas.POSITIONS}, {FIX_DAY} date",
        )

    def transitions(self) -> DataFrame:
        return read_with_schema(
            self.spark,
            f"{self.folder}/{TRANSITIONS}",
            f"{schemas.TRANSITIONS}, {FIX_DAY} date",
        )

    def region_scopes(self) -> DataFrame:
        return read_with_schema(
            self.spark, f"{self.folder}/{REGION_SCOPES}", schemas.REGION_SCOPES
        )

    def region_metrics(self) -> DataFrame:
        return read_geoparquet(
            self.spark, f"{self.folder}/{REGION_METRICS}", schemas.REGION_METRICS
        )
