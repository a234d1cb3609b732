"""Ingestion queries over feed responses, topic messages and the report log."""

from pyspark.sql import DataFrame, SparkSession

from skytally.dataset import Dataset
from skytally.ingest import messages, quality, reports, snapshots
from skytally.operators.latest import deduplicate_by_key
from skytally.schemas import MESSAGE_POSITION, STATE_COLUMNS
from skytally.sources.filesystem import create_scratch_folder
from skytally.sources.keyed_table import KeyedTable
from skytally.sources.tables import read_table
from skytally.sources.topics import FolderTopic


def snapshot_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each state vector in the feed responses into a typed report."""
    return snapshots.decode_snapshots(
        read_table(spark, data_dir, "poll_responses")
    ).drop("polled_at")


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when polling returned no data. These cause hourly rates to be understated."""
    return snapshots.find_outages(read_table(spark, data_dir, "poll_responses"))


def bbox_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the report log to the polled bounding box."""
    filtered = reports.filter_by_box(read_table(spark, data_dir, "state_reports"))
    return filtered.select(
        "ingest_seq", "icao24", "last_contact", "time_position", "longitude", "latitude"
    )


def state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the state table from the report log using last-write-wins deduplication."""
    return reports.deduplicate_reports(read_table(spark, data_dir, "state_reports"))


def report_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the report log to a topic and read it back with per-aircraft sequence numbers."""
    topic = FolderTopic(create_scratch_folder(spark, "topic"))
    topic.append(messages.log_to_messages(read_table(spark, data_dir, "state_reports")))
    return messages.add_key_sequence(topic.read(spark)).selectExpr(
        "msg_offset AS ingest_seq",
        "string(msg_key)",
        "string(msg_value)",
        "msg_partition",
        "msg_offset",
        "key_seq",
    )


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid messages into typed reports, deduplicating redeliveries."""
    accepted = messages.accepted(_read_validated_messages(spark, data_dir))
    return deduplicate_by_key(accepted, MESSAGE_POSITION).select(
        "msg_partition", "msg_offset", *STATE_COLUMNS
    )


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert invalid messages into a quarantine table and read them back with their rejection reasons."""
    quarantine = KeyedTable(
        spark, create_scratch_folder(spark, "rejects"), messages.QUARANTINE
    )
    quarantine.upsert(messages.rejected(_read_validated_messages(spark, data_dir)))
    return quarantine.read().selectExpr(
        "msg_partition",
        "msg_offset",
        "reason",
        "field_name",
        "bigint(octet_length(msg_value)) AS value_bytes",
    )


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count message deliveries by outcome for each topic partition."""
    return messages.count_message_outcomes(_read_validated_messages(spark, data_dir))


def report_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completeness and freshness metrics for the report log, per day and position source."""
    return quality.compute_daily_quality(read_table(spark, data_dir, "state_reports"))


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports that a streaming job would drop for each watermark delay."""
    return quality.count_late_reports(read_table(spark, data_dir, "state_reports"))


def receiver_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage per ground receiver, including how many reports only it received."""
    return quality.compute_receiver_coverage(Dataset(spark, data_dir).reports)


def _read_validated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.validate_messages(read_table(spark, data_dir, "topic_messages"))
