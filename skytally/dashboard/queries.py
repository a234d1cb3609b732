"""Dashboard queries. Each computes one view for all regions at once."""

from pyspark.sql import Column, DataFrame, SparkSession

from skytally.dashboard import history
from skytally.dashboard.recent import RecentActivity
from skytally.dataset import Dataset
from skytally.ingest.reports import deduplicate_reports_where
from skytally.operators.reuse import materialize
from skytally.traffic.transitions import find_transitions


def region_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selectable regions in sorted order, with the default flagged."""
    return history.get_selectable_regions(
        find_transitions(Dataset(spark, data_dir).positions)
    )


def region_transition_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's transitions from and to other regions, ranked oldest first."""
    return history.build_handover_log(
        materialize(find_transitions(Dataset(spark, data_dir).positions))
    )


def related_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regions that each region has ever exchanged aircraft with."""
    return history.get_related_region_pairs(
        find_transitions(Dataset(spark, data_dir).positions)
    )


def recent_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airborne positions from the last five minutes in each region and its related regions."""
    key_cols = ("selected_ident", "icao24", "last_contact", "ident")
    positions = _build_recent_activity(Dataset(spark, data_dir)).positions()
    return positions.select(
        *key_cols, "anchor_time", "time_position", "callsign", "longitude", "latitude"
    )


def entrance_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aircraft that entered each region from another in the last five minutes, ranked newest first."""
    return _build_recent_activity(Dataset(spark, data_dir)).entrance_board()


def exit_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aircraft that left each region for another in the last five minutes, ranked newest first."""
    return _build_recent_activity(Dataset(spark, data_dir)).exit_board()


def active_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regions to draw on each region's live map, with their label points."""
    dataset = Dataset(spark, data_dir)
    return _build_recent_activity(dataset).active_regions(dataset.airspace.regions)


def aircraft_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, heading and entry/exit status of the aircraft on each region's live map."""
    return _build_recent_activity(Dataset(spark, data_dir)).aircraft()


def _build_recent_activity(dataset: Dataset) -> RecentActivity:
    def load_positions(condition: Column) -> DataFrame:
        return dataset.airspace.enrich(
            deduplicate_reports_where(dataset.table("state_reports"), condition)
        )

    transitions, scopes = history.build_transitions_and_scopes(dataset.positions)
    return RecentActivity(load_positions, transitions, scopes=scopes)
