"""Queries on tracks and flights."""

from pyspark.sql import DataFrame, SparkSession

from skytally.dataset import Dataset
from skytally.ingest.reports import deduplicate_reports
from skytally.tracks import conflicts, coverage, events, points


def track_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build deduplicated, time-ordered tracks with the time, distance and speed between consecutive fixes."""
    fixes = Dataset(spark, data_dir).fixes
    return points.build_tracks(
        fixes.select(
            "icao24",
            "time_position",
            "last_contact",
            "longitude",
            "latitude",
            "on_ground",
        )
    )


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find isolated position outliers that would cause spurious transitions."""
    return points.find_jumps(Dataset(spark, data_dir).fixes)


def track_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all tracks to aligned one-minute intervals."""
    return points.resample(Dataset(spark, data_dir).fixes)


def takeoffs_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find take-offs and landings, with their location and region."""
    return events.find_movements(Dataset(spark, data_dir).labelled_fixes)


def emergency_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which an aircraft squawked an emergency code, and the regions involved."""
    dataset = Dataset(spark, data_dir)
    reports = deduplicate_reports(
        events.prefilter_emergency_reports(dataset.table("state_reports"))
    )
    return events.find_emergencies(reports, dataset.airspace)


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of airborne aircraft that were close in position, altitude and time."""
    return conflicts.find_encounters(Dataset(spark, data_dir).fixes)


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate signal dropouts of airborne aircraft per one-degree cell."""
    return coverage.dropouts_per_cell(Dataset(spark, data_dir).fixes)
