"""Backfill helpers that replay a captured table, unchanged, through a streaming job in arrival order."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx

from skytally.functions.columns import ColumnOrName, as_column
from skytally.sources.filesystem import create_scratch_folder

NUM_REPLAY_BATCHES = 3


def replay_batch_number(df: DataFrame, arrival_col: ColumnOrName, count: int) -> Column:
    """Assign rows to `count` consecutive batches of similar size by the non-null numeric `arrival_col`."""
    quantiles = [i / count for i in range(1, count)]
    boundaries = (
        df.agg(percentile_approx(arrival_col, quantiles, accuracy=100)).first()[0]
        if quantiles
        else None
    )
    return sum(
        (
            (as_column(arrival_col) > boundary).cast("int")
            for boundary in boundaries or ()
        ),
        lit(0),
    )


def replay_in_batches(
    df: DataFrame,
    arrival_col: ColumnOrName,
    count: int = NUM_REPLAY_BATCHES,
    columns: Sequence[str] = ("*",),
) -> Iterator[DataFrame]:
    """Yield the same stream `count` times, exposing one more batch each time.

    A job that drains each stream in turn, resuming from its checkpoint, processes every row exactly once.
    """
    spark = df.sparkSession
    landing_dir = f"{create_scratch_folder(spark, 'replay')}/landing"
    batched_df = df.select(
        *columns, replay_batch_number(df, arrival_col, count).alias("instalment")
    )
    batched_df.write.partitionBy("instalment").parquet(landing_dir)
    for latest_batch in range(count):
        partitions = ",".join(
            str(batch_number) for batch_number in range(latest_batch + 1)
        )
        yield spark.readStream.schema(batched_df.schema[:-1]).parquet(
            f"{landing_dir}/instalment={{{partitions}}}"
        )
