"""Streaming topic health metrics: message volume, rejections and latency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    octet_length,
    try_divide,
    when,
    zeroifnull,
)

from skytally.functions.epochs import MINUTE, epoch_second, period_index, utc_timestamp
from skytally.ingest.messages import validate_messages
from skytally.sources.keyed_table import TableLayout, day_of_timestamp
from skytally.streaming.arrivals import UpsertBatch, compute_updated_totals
from skytally.streaming.live_job import StreamingJob

WINDOW_SECONDS = 15 * MINUTE

HEALTH_WINDOWS = TableLayout(
    columns="msg_partition int, window_start timestamp_ntz, deliveries bigint, rejected bigint, "
    "value_bytes bigint, total_delay_s double, max_delay_s double",
    key=("msg_partition", "window_start"),
    day_rule=day_of_timestamp("window_start"),
    day_column="window_day",
)


class TopicHealth(StreamingJob):
    """Tracks deliveries and the delay from last contact to publication, per topic partition and 15-minute window.

    Counts, sums and maxima can be merged in any order, so windows never close and early or late messages still count.
    """

    reads = ("msg_partition", "msg_time", "msg_value")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._windows = self._table("windows", HEALTH_WINDOWS)

    def apply(self, batch_df: DataFrame, batch_id: str | None = None) -> None:
        msg_epoch = epoch_second("msg_time")
        delay = when(isnull("reason"), msg_epoch - col("last_contact").cast("double"))
        window_start = utc_timestamp(
            period_index(msg_epoch, WINDOW_SECONDS) * WINDOW_SECONDS
        ).alias("window_start")
        batch_metrics = (
            validate_messages(batch_df)
            .groupBy("msg_partition", window_start)
            .agg(
                count("*").alias("deliveries"),
                count("reason").alias("rejected"),
                zeroifnull(F.sum(octet_length("msg_value"))).alias("value_bytes"),
                F.sum(delay).alias("total_delay_s"),
                F.max(delay).alias("max_delay_s"),
            )
        )
        deltas = UpsertBatch(batch_metrics, HEALTH_WINDOWS)
        aggs = [
            F.sum(name).alias(name)
            for name in ("deliveries", "rejected", "value_bytes", "total_delay_s")
        ]
        aggs.append(F.max("max_delay_s").alias("max_delay_s"))
        stored = self._windows.read(deltas.days)
        self._windows.upsert(
            compute_updated_totals(stored, deltas.rows, HEALTH_WINDOWS, aggs), batch_id
        )

    def result(self) -> DataFrame:
        mean_delay = try_divide(
            "total_delay_s", col("deliveries") - col("rejected")
        ).alias("mean_delay_s")
        count_cols = ("deliveries", "rejected", "value_bytes")
        return self._windows.read().select(
            *HEALTH_WINDOWS.key, *count_cols, mean_delay, "max_delay_s"
        )
