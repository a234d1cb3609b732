"""The persisted state table: one row per aircraft and contact time, partitioned by contact day."""

from pyspark.sql import DataFrame, SparkSession

from skytally import schemas
from skytally.ingest.reports import deduplicate_reports
from skytally.schemas import MESSAGE_POSITION, REPORT_KEY
from skytally.sources.keyed_table import KeyedTable, TableLayout, day_of
from skytally.sources.tables import read_validated, read_column_names

# Layout written by the consumer. Restored rows have a null message position, so any message overwrites them.
STATES_FROM_MESSAGES = TableLayout(
    columns=f"{schemas.STATES}, msg_offset bigint, msg_suboffset int, msg_partition int",
    key=REPORT_KEY,
    version=MESSAGE_POSITION,
    day_rule=day_of("last_contact"),
    day_column="contact_day",
)
# Layout produced by compacting the report log.
STATES_FROM_LOG = TableLayout(
    columns=schemas.REPORTS,
    key=REPORT_KEY,
    version=("ingest_seq",),
    day_rule=day_of("last_contact"),
    day_column="contact_day",
)


def open_state_table(spark: SparkSession, path: str) -> KeyedTable | None:
    """Open the state table at `path`, detecting its layout. Return None if the path is not a state table."""
    layouts = {
        layout.columns: layout for layout in (STATES_FROM_MESSAGES, STATES_FROM_LOG)
    }
    layout = layouts.get(KeyedTable.declared_columns(spark, path))
    return layout and KeyedTable(spark, path, layout)


def read_current_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per report key from a state table, a report log or a plain copy of a state table.

    It is safe to read a state table while its consumer is running: the result is a snapshot as of the last batch.
    """
    if table := open_state_table(spark, path):
        return table.read()
    if "ingest_seq" in read_column_names(spark, path):
        return deduplicate_reports(read_validated(spark, path, schemas.REPORTS))
    return read_validated(spark, path, schemas.STATES)
