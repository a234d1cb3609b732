"""Micro-batch upsert helpers that collect batch metrics to minimize the data read by key lookups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, concat_ws, lit, octet_length

from skytally.operators.reuse import (
    broadcast_if_small,
    materialize_with_metrics,
    total_bytes,
)
from skytally.sources.keyed_table import TableLayout


class UpsertBatch:
    """Materialized `rows` to upsert, unique by key, and the target table's affected partitions (`days`)."""

    def __init__(self, df: DataFrame, layout: TableLayout):
        key_bytes = total_bytes(octet_length(concat_ws("", *layout.key)))
        self.rows, metrics = materialize_with_metrics(
            df, days=layout.days(), key_bytes=key_bytes
        )
        self.days: list[str] = metrics["days"]
        self._key = layout.key
        self._key_bytes = metrics["key_bytes"]

    def keys(self, *subset: str) -> DataFrame:
        """Return the keys, or the distinct values of a `subset` of key columns, broadcast if the batch is small."""
        keys = (
            self.rows.select(*subset).distinct()
            if subset
            else self.rows.select(*self._key)
        )
        return broadcast_if_small(keys, self._key_bytes)


def compute_updated_totals(
    stored: DataFrame, deltas: DataFrame, layout: TableLayout, aggs: list[Column]
) -> DataFrame:
    """Merge `deltas` with the stored totals and return rows only for the keys present in `deltas`."""
    return (
        deltas.withColumn("changed", lit(True))
        .unionByName(stored, allowMissingColumns=True)
        .groupBy(*layout.key)
        .agg(*aggs, bool_or("changed").alias("changed"))
        .filter("changed")
    )
