"""Common base DataFrames for queries over a folder of input tables."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from skytally.ingest.reports import REPORT_ORDER, deduplicate_reports
from skytally.regions.airspace import Airspace
from skytally.sources.tables import read_table
from skytally.tracks.points import filter_valid_fixes


@dataclass(frozen=True)
class Dataset:
    """Lazy views of the tables in `folder`. Spark prunes the columns that a query does not use."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def airspace(self) -> Airspace:
        """The control centres of the active boundary edition."""
        return Airspace.of_centres(self.table("airspace_features"))

    @cached_property
    def reports(self) -> DataFrame:
        """Deduplicated reports: the last ingested record for each aircraft and contact time."""
        report_log = self.table("state_reports")
        return REPORT_ORDER.vouch_for(
            deduplicate_reports(report_log).drop("ingest_seq"), source=report_log
        )

    @cached_property
    def positions(self) -> DataFrame:
        """Deduplicated reports with one row per containing region, or a single row labelled as outside."""
        return self.airspace.enrich(self.reports)

    @cached_property
    def fixes(self) -> DataFrame:
        """Deduplicated reports that have a timestamp and coordinates."""
        return filter_valid_fixes(self.reports)

    @cached_property
    def labelled_fixes(self) -> DataFrame:
        """Fixes with exactly one region label each."""
        return self.airspace.label(self.fixes)
