"""Base class for jobs that incrementally update tables from a stream."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from skytally.sources.keyed_table import KeyedTable, TableLayout
from skytally.streaming.runner import run_stream


class StreamingJob(ABC):
    """Merges a stream's micro-batches into keyed tables, stored in one folder alongside the checkpoint.

    When arbitrarily late reports are accepted, a watermark can never evict rows from Spark's state store. Such
    jobs keep their state in tables instead, and each batch reads only the day partitions and keys it affects.
    """

    # Input columns the job requires. Spark cannot prune columns through `foreachBatch`.
    reads: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: str | None = None) -> None:
        """Process one micro-batch. Retrying the last `batch_id` must be idempotent, even after a partial failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    def run(self, stream: DataFrame, every: str | None = None) -> None:
        """Resume from the checkpoint and drain the stream; with `every`, keep running until interrupted."""
        writer = self._prepare(stream.select(*self.reads)).writeStream.outputMode(
            "update"
        )
        run_stream(
            writer.foreachBatch(self._apply_numbered), f"{self.folder}/progress", every
        )

    def _prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the stream before it reaches `apply`. No-op by default."""
        return stream

    def _table(self, name: str, layout: TableLayout) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", layout)

    def _apply_numbered(self, batch_df: DataFrame, batch_number: int) -> None:
        """Call `apply` with a batch ID built from the query ID and batch number.

        Both persist across restarts and reset when the checkpoint is removed.
        """
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        self.apply(batch_df, f"{query_id}/{batch_number}")
