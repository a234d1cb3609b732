"""Topics of keyed messages, backed by Kafka or by a folder of Parquet files.

Both backends read and write `schemas.MESSAGES`, so jobs can use them interchangeably.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter

from skytally import schemas
from skytally.functions.epochs import to_utc_ntz
from skytally.sources.landing import read_parquet_stream

DEFAULT_TOPIC = "airspace-events"
# Maximum messages or files per micro-batch, not in total: the consumer checkpoints after each batch and continues.
DEFAULT_BATCH_LIMIT = 2000
MESSAGES_PER_RANGE = 10_000_000


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic with one subfolder per topic partition. `batch_limit` counts files."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(schemas.MESSAGES).parquet(self.path)

    def subscribe(
        self, spark: SparkSession, batch_limit: int | None = DEFAULT_BATCH_LIMIT
    ) -> DataFrame:
        return read_parquet_stream(spark, self.path, schemas.MESSAGES, batch_limit)

    def append(self, messages: DataFrame) -> None:
        messages.write.mode("append").partitionBy("msg_partition").parquet(self.path)

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return an exactly-once stream writer. Readers only see files from committed batches."""
        return (
            messages.writeStream.format("parquet")
            .partitionBy("msg_partition")
            .option("path", self.path)
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector. Brokers assign offsets, and `batch_limit` counts messages."""

    servers: str
    name: str = DEFAULT_TOPIC

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.format("kafka").options(**self.reader_options()).load()
        )

    def subscribe(
        self, spark: SparkSession, batch_limit: int | None = DEFAULT_BATCH_LIMIT
    ) -> DataFrame:
        reader = spark.readStream.format("kafka").options(
            **self.reader_options(batch_limit)
        )
        return from_kafka_records(reader.load())

    def append(self, messages: DataFrame) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.linger.ms": "5",
            "topic": self.name,
        }
        for range_df in split_into_offset_ranges(messages):
            to_kafka_records(range_df).write.format("kafka").options(**options).save()

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return an at-least-once stream writer. Duplicates are safe for consumers that upsert by report key."""
        return messages.writeStream.foreachBatch(
            lambda batch_df, _: self.append(batch_df)
        )

    def reader_options(self, batch_limit: int | None = None) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        return options | (
            {"maxOffsetsPerTrigger": str(batch_limit)} if batch_limit else {}
        )


Topic = FolderTopic | KafkaTopic


def open_topic(uri: str) -> Topic:
    """Return a `KafkaTopic` for `kafka://host:port[,host:port]/name`, or a `FolderTopic` for anything else."""
    parsed_uri = urlsplit(uri)
    if parsed_uri.scheme == "kafka":
        return KafkaTopic(
            parsed_uri.netloc, parsed_uri.path.strip("/") or DEFAULT_TOPIC
        )
    return FolderTopic(uri)


def from_kafka_records(records: DataFrame) -> DataFrame:
    return records.select(
        col("offset").alias("msg_offset"),
        lit(None).cast("int").alias("msg_suboffset"),
        to_utc_ntz("timestamp").alias("msg_time"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        col("partition").alias("msg_partition"),
    )


def split_into_offset_ranges(
    messages: DataFrame, range_size: int = MESSAGES_PER_RANGE
) -> Iterator[DataFrame]:
    """Yield consecutive offset ranges of about `range_size` messages, which also bounds a hot key's rows per range."""
    num_ranges = math.ceil(messages.count() / range_size)
    offset = col("msg_offset")
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    boundaries = (
        messages.agg(percentile_approx(offset, quantiles, 100 * num_ranges)).first()[0]
        if quantiles
        else ()
    )
    remaining_df = messages
    for boundary in sorted(set(boundaries)):
        yield remaining_df.filter(offset <= boundary)
        remaining_df = messages.filter(offset > boundary)
    yield remaining_df


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, partitioned by key and sorted by offset.

    Kafka only preserves order per producer, so a single task sends all of a key's messages within a range.
    """
    return (
        messages.repartition("msg_key")
        .sortWithinPartitions("msg_offset", "msg_suboffset")
        .selectExpr(
            "msg_key AS key", "msg_value AS value", "msg_partition AS partition"
        )
    )
