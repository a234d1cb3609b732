"""Tests for running aggregates, ranking, latest-per-key deduplication and salted joins against pure Python."""

import random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from skytally.operators import running
from skytally.operators.hot_keys import salted_join
from skytally.operators.latest import latest_per_key
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def series():
    rng = random.Random(2)
    sort_keys = rng.sample(range(-200_000, 200_000), 300) + [2**60, 2**60 + 1]
    return [
        (rng.choice("ab"), sort_key, rng.choice([None, *range(-9, 9)]))
        for sort_key in sort_keys
    ]


def get_preceding_values(series, group, sort_key):
    return [
        value
        for row_group, row_sort_key, value in series
        if row_group == group and row_sort_key < sort_key and value is not None
    ]


@pytest.mark.parametrize(
    "in_blocks", [running.in_even_blocks, running.in_quantile_blocks]
)
def test_running_aggregates_carry_across_blocks(spark, series, in_blocks):
    blocked_df = in_blocks(
        spark.createDataFrame(series, "g string, o bigint, v int"), "o"
    )
    sum_df = running.with_preceding_sum(
        blocked_df, "found", "v", order="o", group=["g"]
    )
    max_df = running.with_preceding_max(
        blocked_df, "found", "v", order="o", group=["g"]
    )
    for result_df, aggregate in [
        (sum_df, sum),
        (max_df, lambda values: max(values, default=None)),
    ]:
        expected = [
            (group, sort_key, aggregate(get_preceding_values(series, group, sort_key)))
            for group, sort_key, _ in series
        ]
        assert_same_rows(result_df.select("g", "o", "found").collect(), expected)


@pytest.mark.parametrize("few_values", [False, True])
def test_equal_values_share_a_rank(spark, series, few_values):
    rows = [(group, sort_key // 50_000 * 50_000) for group, sort_key, _ in series]
    ranked_df = running.with_rank(
        spark.createDataFrame(rows, "g string, v bigint"),
        "r",
        col("v"),
        ["g"],
        few_values,
    )
    expected = [
        (*row, 1 + sum(group == row[0] and value < row[1] for group, value in rows))
        for row in rows
    ]
    assert_same_rows(ranked_df.collect(), expected)


def test_latest_per_key_returns_entire_row_and_preserves_null_keys(spark):
    rows = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("a", None, "unversioned"),
        (None, 1, "x"),
        (None, 5, "y"),
    ]
    latest_df = latest_per_key(
        spark.createDataFrame(rows, "k string, version int, v string"),
        ["k"],
        ["version"],
    )
    assert_same_rows(latest_df.collect(), [("a", 2, None), (None, 5, "y")])


def test_salted_join_returns_all_matches_and_spreads_hot_key_across_partitions(spark):
    left_rows = [(0 if i < 200 else i, i) for i in range(230)] + [(None, 0)]
    right_rows = [(key, i) for i, key in enumerate([0, 0, 0, 210, 999, None])]
    joined_df = salted_join(
        spark.createDataFrame(left_rows, "k bigint, l int"),
        spark.createDataFrame(right_rows, "k bigint, r int"),
        "k",
        10,
    )
    actual = joined_df.select(
        "k", "l", "r", spark_partition_id().alias("task")
    ).collect()
    expected = [
        (left_key, a, b)
        for left_key, a in left_rows
        for right_key, b in right_rows
        if left_key == right_key and left_key is not None
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    assert len({row.task for row in actual if row.k == 0}) >= 5
