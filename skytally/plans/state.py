"""Batch maintenance of the keyed state table and the transition log derived from it."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    struct,
    when,
)

from skytally.functions.epochs import utc_date
from skytally.ingest.state_table import STATES_FROM_LOG
from skytally.schemas import REPORT_KEY, STATE_COLUMNS
from skytally.sources.keyed_table import KeyedTable
from skytally.streaming.consumer import StateConsumer

log = logging.getLogger(__name__)


def merge_messages(consumer: StateConsumer, messages: DataFrame) -> DataFrame:
    """Upsert a batch of messages, and return the whole state table with the `outcome` of each row.

    The outcome is `inserted`, `updated`, `replayed` (a message left the row unchanged) or `untouched`.
    """
    join_keys = list(REPORT_KEY)
    state = struct(*STATE_COLUMNS)
    previous_states = consumer.result().select(*join_keys, state.alias("stored"))
    message_keys = (
        consumer.consume(messages)
        .select(*join_keys, lit(True).alias("in_messages"))
        .distinct()
    )
    outcome = (
        when(isnull("in_messages"), "untouched")
        .when(isnull("stored"), "inserted")
        .when(col("stored") == state, "replayed")
        .otherwise("updated")
    )
    joined = consumer.result().join(
        message_keys.join(previous_states, join_keys, "left"), join_keys, "left"
    )
    return joined.select(*STATE_COLUMNS, outcome.alias("outcome"))


def compact_log(batch: DataFrame, path: str) -> KeyedTable:
    """Merge a batch of the report log into the table at `path`, rewriting only the affected day partitions."""
    table = KeyedTable(batch.sparkSession, path, STATES_FROM_LOG)
    rewritten_days = table.rewrite(batch)
    log.info(
        "Rewrote %d of the %d days of %s", len(rewritten_days), len(table.commits), path
    )
    return table


def summarise_days(report_log: DataFrame, table: KeyedTable) -> DataFrame:
    """Return the log's row count and the compacted table's summary statistics for each contact day."""
    day = utc_date("last_contact").alias("contact_day")
    input_counts = report_log.groupBy(day).agg(count("*").alias("rows_in"))
    states = table.read()
    compacted_stats = states.groupBy(day).agg(
        count("*").alias("rows_kept"),
        count_distinct("icao24").alias("aircraft"),
        F.min("last_contact").alias("first_contact"),
        F.max("last_contact").alias("final_contact"),
        F.max("ingest_seq").alias("max_ingest_seq"),
    )
    return input_counts.join(compacted_stats, "contact_day")


def diff_transition_logs(old_log: DataFrame, new_log: DataFrame) -> DataFrame:
    """Return each distinct row of two transition logs with an `outcome` of `kept`, `removed` or `added`."""
    key_cols = (*REPORT_KEY, "ident_new")
    detail_cols = ("ident_prev", "time_position", "callsign")
    outcome = (
        when(bool_and("is_new"), "added")
        .when(bool_or("is_new"), "kept")
        .otherwise("removed")
    )
    return (
        old_log.withColumn("is_new", lit(False))
        .unionByName(new_log.withColumn("is_new", lit(True)))
        .groupBy(*key_cols, *detail_cols)
        .agg(outcome.alias("outcome"))
        .select(*key_cols, "outcome", *detail_cols)
    )
