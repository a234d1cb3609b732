"""Producer that publishes one keyed message per state vector in the feed responses."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.streaming.listener import StreamingQueryProgress

from skytally.ingest.messages import encode_messages
from skytally.ingest.snapshots import decode_snapshots
from skytally.sources.topics import Topic
from skytally.streaming.runner import run_stream

log = logging.getLogger(__name__)


def publish_responses(
    responses: DataFrame, topic: Topic, checkpoint: str, every: str | None = None
) -> int:
    """Publish a stream of responses, skipping failed and empty ones, and return the number of messages published.

    Nothing is validated here: the consumer decides which messages are valid for the state table.
    """
    published_count = 0

    def record_progress(progress: StreamingQueryProgress) -> None:
        nonlocal published_count
        published_count += progress.observedMetrics["published"].messages
        log.info("Published %d messages so far", published_count)

    messages = encode_messages(
        decode_snapshots(responses), "response_id", col("polled_at"), "vector_pos"
    )
    observed_messages = messages.observe("published", count("*").alias("messages"))
    run_stream(
        topic.stream_writer(observed_messages), checkpoint, every, record_progress
    )
    return published_count
