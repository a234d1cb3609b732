"""Assign rows to shards with a CRUSH-style weighted hash tree of regions, racks and shards (Weil et al., 2006).

Each level uses weighted rendezvous hashing: every child gets a hash-based score inversely proportional to its
weight, and the lowest is selected. Scores are independent of siblings, so after a weight change rows only move into
or out of a subtree whose weight changed. Placement is one column expression, with no shuffle, lookup or Python UDF.

A shard can be reserved. It keeps its weight, but rows that hash to it retry from the root. Opening it changes no
weights, so it takes a proportional share from every other shard and no other rows move.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_min,
    coalesce,
    col,
    from_json,
    lit,
    log,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from skytally.errors import JobError, failing_as
from skytally.functions.columns import ColumnOrName, let, make_struct
from skytally.llm.frames import hash_range_bucket, uniform_hash, unique_column_name
from skytally.operators.running import with_preceding_sum

SHARDS_TYPE = "array<struct<name: int, weight: double, is_open: boolean>>"
RACKS_TYPE = f"array<struct<name: string, weight: double, children: {SHARDS_TYPE}>>"
REGIONS_TYPE = f"array<struct<name: string, weight: double, children: {RACKS_TYPE}>>"
# Retry until the probability that a row is unassigned is below this, then fall back to a tree of only open shards.
PROBABILITY_EPSILON = 2.0**-48


@dataclass(frozen=True)
class Shard:
    number: int
    region: str
    rack: str
    weight: float = 1.0
    is_open: bool = True


def build_uniform_layout(
    open_shards: int,
    regions: int = 2,
    racks_per_region: int = 4,
    shards_per_rack: int = 4,
) -> list[Shard]:
    """Build equal-weight shards round-robin over regions and racks. Open the first `open_shards`; reserve the rest."""
    capacity = regions * racks_per_region * shards_per_rack
    if open_shards > capacity:
        raise JobError(
            f"Cannot open {open_shards} shards in a layout that has room for {capacity}."
        )
    return [
        Shard(
            n,
            f"region-{n % regions}",
            f"rack-{n // regions % racks_per_region}",
            is_open=n < open_shards,
        )
        for n in range(capacity)
    ]


def compute_placement(
    key: ColumnOrName, layout: Sequence[Shard], seed: int = 0
) -> Column:
    """Return a key's `region`, `rack` and `shard`. Keys are distributed over open shards in proportion to weight."""
    weighted_shards = [shard for shard in layout if shard.weight > 0]
    open_shards = [shard for shard in weighted_shards if shard.is_open]
    if not open_shards or len({shard.number for shard in layout}) < len(layout):
        raise JobError(
            "Cannot place rows: a layout needs distinct shard numbers and an open shard with a weight."
        )
    retry_probability = 1 - _total_weight(open_shards) / _total_weight(weighted_shards)
    max_attempts = (
        math.ceil(math.log(PROBABILITY_EPSILON, retry_probability))
        if retry_probability > 0
        else 1
    )

    key_hash = xxhash64(lit(seed), key)
    return aggregate(
        sequence(lit(1), lit(max_attempts)),
        lit(None).cast("struct<region: string, rack: string, shard: int>"),
        lambda acc, attempt: coalesce(
            acc, _select_shard(weighted_shards, xxhash64(key_hash, attempt))
        ),
        lambda acc: coalesce(acc, _select_shard(open_shards, key_hash)),
    )


def assign_shards(
    df: DataFrame, layout: Sequence[Shard], key: ColumnOrName = "doc_id", seed: int = 0
) -> DataFrame:
    """Add `region`, `rack` and `shard` columns, replacing any existing columns with those names.

    Placement depends only on the key, layout and seed, so duplicate rows share a shard, as do all null keys.
    """
    temp_col = unique_column_name(df, "_place")
    sharded = df.withColumn(temp_col, compute_placement(key, layout, seed))
    return sharded.withColumns(
        {name: col(temp_col)[name] for name in ("region", "rack", "shard")}
    ).drop(temp_col)


def assign_slots(
    df: DataFrame, order_cols: Sequence[ColumnOrName] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add `slot`, a contiguous zero-based row number within each `shard`, ordered by a hash of `order_cols`.

    Rows with equal `order_cols` get adjacent slots. Each shard is numbered in parallel blocks, never by a single task.
    """
    sort_key = xxhash64(*order_cols, lit(seed)).alias("draw")
    rows = df.drop("slot").select(struct("*").alias("row"), "shard", sort_key)
    numbered = with_preceding_sum(
        rows.withColumn("block", hash_range_bucket(rows, "draw")),
        "slot",
        lit(1),
        "draw",
        ["shard"],
    )
    return numbered.select("row.*", "slot")


def write_shards(df: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by region, rack and shard, with files sorted by `slot`."""
    sort_cols = ["region", "rack", "shard", "slot"]
    with failing_as(f"write {path}"):
        df.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        ).write.partitionBy(*sort_cols[:3]).parquet(path)


def _select_shard(shards: Sequence[Shard], key_hash: Column) -> Column:
    """Traverse the tree once from the root and return the placement, or null if the selected shard is reserved."""

    def select_in_rack(region: Column, rack: Column) -> Column:
        def place_if_open(shard: Column) -> Column:
            return when(
                shard["is_open"],
                make_struct(
                    region=region["name"], rack=rack["name"], shard=shard["name"]
                ),
            )

        return let(_select_child(rack["children"], key_hash, "shard"), place_if_open)

    def select_in_region(region: Column) -> Column:
        return let(
            _select_child(region["children"], key_hash, "rack"),
            lambda rack: select_in_rack(region, rack),
        )

    regions = from_json(
        lit(json.dumps(_build_tree(shards, ("region", "rack")))), REGIONS_TYPE
    )
    return let(_select_child(regions, key_hash, "region"), select_in_region)


def _select_child(children: Column, key_hash: Column, level: str) -> Column:
    def score_child(child: Column, index: Column) -> Column:
        return make_struct(
            time=-log(uniform_hash(key_hash, lit(level), child["name"]))
            / child["weight"],
            place=index,
        )

    return children[array_min(transform(children, score_child))["place"]]


def _build_tree(shards: Sequence[Shard], levels: Sequence[str]) -> list[dict]:
    if not levels:
        return [
            {"name": shard.number, "weight": shard.weight, "is_open": shard.is_open}
            for shard in shards
        ]
    group_key = attrgetter(levels[0])
    groups = [
        (name, list(group))
        for name, group in groupby(sorted(shards, key=group_key), group_key)
    ]
    return [
        {
            "name": name,
            "weight": _total_weight(group),
            "children": _build_tree(group, levels[1:]),
        }
        for name, group in groups
    ]


def _total_weight(shards: Sequence[Shard]) -> float:
    return math.fsum(shard.weight for shard in shards)
