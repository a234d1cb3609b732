"""Topic consumers. Invalid messages go to a quarantine table and never block valid ones."""

import logging
from abc import abstractmethod
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, when

from skytally import schemas
from skytally.ingest.messages import QUARANTINE, accepted, validate_messages, rejected
from skytally.ingest.state_table import STATES_FROM_MESSAGES
from skytally.operators.latest import deduplicate_by_key
from skytally.operators.reuse import materialize_with_metrics
from skytally.regions.airspace import Airspace
from skytally.schemas import MESSAGE_POSITION, REPORT_KEY
from skytally.sources.keyed_table import TableLayout, day_of_timestamp
from skytally.streaming.live_job import StreamingJob
from skytally.streaming.transition_log import TransitionLog

log = logging.getLogger(__name__)

# Include the report key so distinct reports are not deduplicated, even if two producers gave them
# the same message position.
DELIVERY_KEY = (*MESSAGE_POSITION, *REPORT_KEY)
LABELLED_MESSAGES = TableLayout(
    columns=f"msg_partition int, msg_offset bigint, msg_suboffset int, msg_time timestamp_ntz, {schemas.POSITIONS}",
    key=(*DELIVERY_KEY, "ident"),
    day_rule=day_of_timestamp("msg_time"),
    day_column="published_day",
)


class Consumer(StreamingJob):
    """Base topic consumer. `counts` tracks the messages `written` (including updates) and `rejected` in this run."""

    reads = (*MESSAGE_POSITION, "msg_time", "msg_key", "msg_value")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.rejects = self._table("rejects", QUARANTINE)
        self.counts = Counter(written=0, rejected=0)

    def apply(self, batch_df: DataFrame, batch_id: str | None = None) -> None:
        self.consume(batch_df, batch_id)

    def consume(self, messages: DataFrame, batch_id: str | None = None) -> DataFrame:
        """Parse the messages once, quarantine the invalid ones, and store and return the valid ones."""
        rejected_payload = when(isnotnull("reason"), col("msg_value"))
        validated, counts = materialize_with_metrics(
            validate_messages(messages).withColumn("msg_value", rejected_payload),
            written=count_if(isnull("reason")),
            rejected=count("reason"),
        )
        if counts["rejected"]:
            self.rejects.upsert(rejected(validated), batch_id)
        reports = accepted(validated)
        self._store(reports, batch_id)
        self.counts.update(counts)
        log.info(
            "Messages so far: %(written)d written, %(rejected)d rejected", self.counts
        )
        return reports

    @abstractmethod
    def _store(self, reports: DataFrame, batch_id: str | None) -> None:
        """Store accepted messages, which may contain duplicate keys."""


class StateConsumer(Consumer):
    """Maintains the state table: the latest full message for each aircraft and contact time."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.states = self._table("states", STATES_FROM_MESSAGES)

    def restore(self, states: DataFrame) -> None:
        """Load rows saved from an earlier table. Any message with the same key replaces them."""
        null_position = (
            "bigint(NULL) AS msg_offset",
            "int(NULL) AS msg_suboffset",
            "int(NULL) AS msg_partition",
        )
        self.states.upsert(states.selectExpr(*schemas.STATE_COLUMNS, *null_position))

    def result(self) -> DataFrame:
        return self.states.read().drop(*MESSAGE_POSITION)

    def _store(self, reports: DataFrame, batch_id: str | None) -> None:
        self.states.upsert(STATES_FROM_MESSAGES.newest(reports), batch_id)


class LabellingConsumer(Consumer):
    """Stores every accepted message with its regions. Redeliveries are deduplicated however late they arrive."""

    def __init__(self, spark: SparkSession, folder: str, airspace: Airspace):
        super().__init__(spark, folder)
        self._airspace = airspace
        self._labelled = self._table("labelled", LABELLED_MESSAGES)

    def result(self) -> DataFrame:
        return self._labelled.read()

    def _store(self, reports: DataFrame, batch_id: str | None) -> None:
        self._labelled.upsert(
            self._airspace.enrich(deduplicate_by_key(reports, DELIVERY_KEY)), batch_id
        )


class TransitionConsumer(Consumer):
    """Maintains the transition log for the state table derived from the messages."""

    def __init__(self, spark: SparkSession, folder: str, airspace: Airspace):
        super().__init__(spark, folder)
        self._log = TransitionLog(spark, folder, airspace)

    def restore(self, states: DataFrame) -> None:
        """Load rows saved from an earlier table. Any message with the same key replaces them."""
        self._log.update(states, arrival_order=())

    def result(self) -> DataFrame:
        return self._log.result()

    def _store(self, reports: DataFrame, batch_id: str | None) -> None:
        self._log.update(reports, MESSAGE_POSITION, batch_id)
