"""Query entry points for the streaming jobs.

Each query replays a captured table through its job in batches. The job is stopped after every batch and
restarted from its checkpoint, and the final stored table is returned.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skytally.dataset import Dataset
from skytally.functions.epochs import epoch_second
from skytally.sources.filesystem import create_scratch_folder
from skytally.sources.tables import read_table
from skytally.sources.topics import FolderTopic
from skytally.streaming.aircraft import ContactSessions, LatestPositions
from skytally.streaming.boards import RegionBoards
from skytally.streaming.consumer import LabellingConsumer, StateConsumer
from skytally.streaming.live_job import StreamingJob
from skytally.streaming.producer import publish_responses
from skytally.streaming.replay import replay_in_batches
from skytally.streaming.topic_health import TopicHealth
from skytally.streaming.traffic import CruisingGrid, SlidingActivity
from skytally.streaming.transition_log import TransitionLog


def snapshot_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyed messages that the producer publishes for the feed responses."""
    folder = create_scratch_folder(spark, "producer")
    topic = FolderTopic(f"{folder}/topic")
    for responses in replay_in_batches(
        read_table(spark, data_dir, "poll_responses"), "response_id"
    ):
        publish_responses(responses, topic, checkpoint=f"{folder}/progress")
    return topic.read(spark).selectExpr(
        "msg_offset AS response_id",
        "msg_suboffset AS vector_pos",
        "string(msg_key)",
        "string(msg_value)",
        "inline(array(from_json(string(msg_value), 'last_contact bigint, callsign string, longitude double')))",
    )


def message_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state table that the consumer builds from the topic."""
    return _replay_through_job(
        Dataset(spark, data_dir), "topic_messages", StateConsumer
    )


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's messages, labelled with their regions as they arrive."""
    dataset = Dataset(spark, data_dir)
    labelled = _replay_through_job(
        dataset, "topic_messages", partial(LabellingConsumer, airspace=dataset.airspace)
    )
    report_cols = ("icao24", "last_contact", "time_position", "longitude", "latitude")
    return labelled.select(
        "msg_partition", "msg_offset", "ident", "region_name", *report_cols
    )


def stream_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, rejection and latency metrics per topic partition and 15-minute window, for alerting."""
    return _replay_through_job(Dataset(spark, data_dir), "topic_messages", TopicHealth)


def stream_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transition log, updated whenever late or corrected reports change a track."""
    dataset = Dataset(spark, data_dir)
    return _replay_through_job(
        dataset, "state_reports", partial(TransitionLog, airspace=dataset.airspace)
    )


def stream_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest report and region for each aircraft."""
    dataset = Dataset(spark, data_dir)
    return _replay_through_job(
        dataset, "state_reports", partial(LatestPositions, airspace=dataset.airspace)
    )


def stream_recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airborne aircraft counts per region over five-minute windows that slide every minute."""
    dataset = Dataset(spark, data_dir)
    return _replay_through_job(
        dataset, "state_reports", partial(SlidingActivity, airspace=dataset.airspace)
    )


def stream_contact_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's contact sessions, flagging those where contact was lost while airborne."""
    return _replay_through_job(
        Dataset(spark, data_dir), "state_reports", ContactSessions
    )


def stream_cruising_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cruising density grid for the polled bounding box."""
    return _replay_through_job(Dataset(spark, data_dir), "state_reports", CruisingGrid)


def stream_region_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's entrance and exit boards after streaming the topic into the restored state table."""
    dataset = Dataset(spark, data_dir)
    folder = create_scratch_folder(spark, "boards")
    job_factory = partial(RegionBoards, airspace=dataset.airspace)
    job_factory(spark, folder).restore(dataset.table("stored_states"))
    return _replay_through_job(dataset, "topic_messages", job_factory, folder)


def _replay_through_job(
    dataset: Dataset,
    table: str,
    job_factory: Callable[[SparkSession, str], StreamingJob],
    folder: str | None = None,
) -> DataFrame:
    folder = folder or create_scratch_folder(dataset.spark, "live")
    arrival_col = (
        epoch_second("msg_time") if table == "topic_messages" else "ingest_seq"
    )
    job = job_factory(dataset.spark, folder)
    for stream in replay_in_batches(
        dataset.table(table), arrival_col, columns=job.reads
    ):
        job.run(stream)
        job = job_factory(dataset.spark, folder)
    return job.result()
