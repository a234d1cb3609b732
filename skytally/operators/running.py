"""Running aggregates and ranks over data that is too large for a single window partition.

Uses a standard two-level prefix sum: rows are range-partitioned into blocks, each block is scanned
independently, and only one total per block goes through the window that spans all blocks.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, zeroifnull

from skytally.functions.columns import ColumnOrName
from skytally.operators.tasks import get_shuffle_partitions

BLOCK_WIDTH = 65536
BLOCKS_PER_SHUFFLE_PARTITION = 4


def in_even_blocks(rows: DataFrame, order: str) -> DataFrame:
    """Add `block` using fixed-width ranges of `order`, which should hold dense, distinct integers such as seconds."""
    return rows.withColumn("block", floor(col(order) / BLOCK_WIDTH))


def in_quantile_blocks(rows: DataFrame, order: str) -> DataFrame:
    """Add `block` using approximate quantiles of `order`.

    Handles distinct numbers with any distribution, at the cost of one extra scan.
    """
    num_blocks = BLOCKS_PER_SHUFFLE_PARTITION * get_shuffle_partitions(rows)
    quantiles = rows.approxQuantile(
        order, [i / num_blocks for i in range(1, num_blocks)], 0.5 / num_blocks
    )
    splits = [-math.inf, *sorted(set(quantiles) or {0.0}), math.inf]
    bucketed = Bucketizer(splits=splits, inputCol=order, outputCol="block").transform(
        rows
    )
    return bucketed.withColumn("block", col("block").cast("int"))


def with_preceding_sum(
    df: DataFrame,
    output_col: str,
    value: ColumnOrName,
    order: str,
    group: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of `value` over the preceding rows of each non-null group.

    The input must have a `block` column and is scanned twice.
    """
    prefix_sum = zeroifnull("_before_block") + zeroifnull("_within_block")
    return _with_preceding_aggregate(
        df, output_col, F.sum, value, prefix_sum, order, group
    )


def with_preceding_max(
    df: DataFrame,
    output_col: str,
    value: ColumnOrName,
    order: str,
    group: Sequence[str] = (),
) -> DataFrame:
    """Add the maximum of `value` over the preceding rows of each non-null group.

    The input must have a `block` column and is scanned twice.
    """
    return _with_preceding_aggregate(
        df,
        output_col,
        F.max,
        value,
        greatest("_before_block", "_within_block"),
        order,
        group,
    )


def with_rank(
    rows: DataFrame,
    output_col: str,
    value: Column,
    group: Sequence[str] = (),
    few_values: bool = False,
) -> DataFrame:
    """Add each row's rank within its group by ascending `value`, a non-null integer, as in SQL `RANK()`.

    Only distinct values are ranked, so ties add no cost. Set `few_values` to skip splitting into blocks when
    each group's distinct values fit in one task. The input is scanned more than once.
    """
    keys = [*group, "_value"]
    with_value = rows.withColumn("_value", value)
    counts = with_value.groupBy(*keys).count()
    if few_values:
        offsets = counts.withColumn(
            "_lower",
            zeroifnull(F.sum("count").over(_preceding_rows_window(group, "_value"))),
        )
    else:
        offsets = with_preceding_sum(
            in_even_blocks(counts, "_value"), "_lower", "count", "_value", group
        )
    ranks = offsets.select(*keys, (col("_lower") + 1).alias(output_col))
    return with_value.join(ranks, keys).select(*rows.columns, output_col)


def _with_preceding_aggregate(
    df: DataFrame,
    output_col: str,
    agg_func: Callable[[ColumnOrName], Column],
    value: ColumnOrName,
    combine_expr: Column,
    order: str,
    group: Sequence[str],
) -> DataFrame:
    keys = [*group, "block"]
    block_prefixes = (
        df.groupBy(*keys)
        .agg(agg_func(value).alias("_total"))
        .select(
            *keys,
            agg_func("_total")
            .over(_preceding_rows_window(group, "block"))
            .alias("_before_block")
        )
    )
    return (
        df.withColumn(
            "_within_block", agg_func(value).over(_preceding_rows_window(keys, order))
        )
        .join(block_prefixes, keys)
        .withColumn(output_col, combine_expr)
        .drop("block", "_before_block", "_within_block")
    )


def _preceding_rows_window(partition_cols: Sequence[str], order: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
