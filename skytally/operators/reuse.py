"""Helpers to materialize a DataFrame for reuse and choose a join strategy from its measured size."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from skytally.sources.filesystem import create_scratch_folder, get_shared_folder

BROADCAST_LIMIT_SETTING = "spark.skytally.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
# Approximate hash table footprint of a row with a few fixed-width columns.
NARROW_ROW_BYTES = 64


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def attach_observation(
    df: DataFrame, **agg_exprs: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes the given aggregates during the next action on the DataFrame."""
    observation = Observation()
    return (
        df.observe(
            observation, *(expr.alias(name) for name, expr in agg_exprs.items())
        ),
        observation,
    )


def materialize_with_metrics(
    df: DataFrame, **agg_exprs: Column
) -> tuple[DataFrame, dict]:
    """Materialize the DataFrame and return it with the given aggregates, computed in the same pass."""
    df, observation = attach_observation(df, **agg_exprs)
    return materialize(df), observation.get


def write_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the DataFrame as Parquet and return it with its row count.

    Unlike a checkpoint, this resets the optimizer's size estimates, which iterative joins inflate.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    df, observation = attach_observation(df, written=count("*"))
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), observation.get["written"]


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a broadcast join if `size_bytes` is within the broadcast limit, and a sort-merge join otherwise."""
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    return df.hint("broadcast" if size_bytes <= limit else "merge")


def total_bytes(variable_bytes: Column | int = 0) -> Column:
    """Return an aggregate expression that estimates the size of a join input in bytes.

    `variable_bytes` is the additional size of a row's strings and arrays.
    """
    return coalesce(F.sum(lit(NARROW_ROW_BYTES) + variable_bytes), lit(0))


def prepare_lookup(df: DataFrame, variable_bytes: Column | int = 0) -> DataFrame:
    """Materialize the smaller side of a join and broadcast it if its measured size is within the limit.

    Otherwise both sides go through a plain shuffle, which Spark's skew join optimization needs to split a hot key.
    """
    df, metrics = materialize_with_metrics(df, size_bytes=total_bytes(variable_bytes))
    return broadcast_if_small(df, metrics["size_bytes"])
