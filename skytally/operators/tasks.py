"""Helpers for task parallelism and for shipping code to executors."""

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input with very few splits, such as a three-partition topic, before expensive parsing.

    An input that already uses at least half of the cores is returned unchanged, so large inputs are never shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or 2 * df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
