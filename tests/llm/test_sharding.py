import re
import zlib
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from skytally.errors import JobError
from skytally.llm import queries
from skytally.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    compute_placement,
    assign_slots,
    write_shards,
)
from tests.llm.corpus import DOCUMENTS_SCHEMA, create_corpus_views, get_physical_plan

NUM_KEYS = 24_000


def placed(spark, *layouts):
    return (
        spark.range(NUM_KEYS)
        .select(*(compute_placement("id", layout) for layout in layouts))
        .collect()
    )


def assert_contiguous_slots(rows):
    sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_keys_are_distributed_in_proportion_to_shard_weights(spark):
    layout = [
        Shard(0, "west", "a", 1),
        Shard(1, "west", "a", 3),
        Shard(2, "west", "b", 2),
        Shard(3, "east", "a", 6),
    ]
    layout += [Shard(4, "east", "b", 5, is_open=False), Shard(5, "north", "a", 0)]
    counts = Counter(tuple(placement) for (placement,) in placed(spark, layout))
    expected = {
        (shard.region, shard.rack, shard.number): NUM_KEYS * shard.weight / 12
        for shard in layout[:4]
    }
    assert dict(counts) == pytest.approx(expected, rel=0.08)


def test_opening_a_shard_rebalances_from_all_others_with_minimal_movement(spark):
    moves = [
        (old.shard, new.shard)
        for old, new in placed(
            spark, build_uniform_layout(24), build_uniform_layout(25)
        )
        if old != new
    ]
    assert {new for _, new in moves} == {24} and {old for old, _ in moves} == set(
        range(24)
    )
    assert len(moves) == pytest.approx(NUM_KEYS / 25, rel=0.12)


def test_rebalancing_is_limited_to_reweighted_subtrees(spark):
    layout = build_uniform_layout(32)
    # Shards 0 and 8 share a rack, so the first change preserves every rack and region weight.
    redistributed = [
        replace(shard, weight={0: 1.5, 8: 0.5}.get(shard.number, 1)) for shard in layout
    ]
    upweighted = [replace(layout[0], weight=3), *layout[1:]]
    placements = placed(spark, layout, redistributed, upweighted)

    assert {
        placement[:2]
        for old, new, _ in placements
        if old != new
        for placement in (old, new)
    } == {("region-0", "rack-0")}
    target_subtrees = {
        next(new[:n] for n in (1, 2, 3) if old[:n] != new[:n])
        for old, _, new in placements
        if old != new
    }
    assert target_subtrees == {
        ("region-0",),
        ("region-0", "rack-0"),
        ("region-0", "rack-0", 0),
    }


def test_edge_case_rows_get_partition_independent_slots_and_are_written_in_order(
    spark, configure, tmp_path
):
    rows = [(doc_id, "text") for doc_id in range(200)]
    rows += [(None, "no id"), (None, None), (500, "x" * 300_000), (501, "")]
    documents = spark.createDataFrame(rows + rows[:20], DOCUMENTS_SCHEMA)
    conflicting_columns = (
        "-1 AS SHARD",
        "-1 AS slot",
        "1 AS draw",
        "2 AS block",
        "3 AS _place",
        "4 AS row",
    )
    sharded = assign_slots(
        assign_shards(
            documents.selectExpr("*", *conflicting_columns),
            build_uniform_layout(3, 2, 1, 2),
        )
    )
    actual = sharded.collect()
    assert_contiguous_slots(actual)
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        rows + rows[:20]
    )
    assert {(row.draw, row.block, row["_place"], row.row) for row in actual} == {
        (1, 2, 3, 4)
    }

    configure({"spark.sql.shuffle.partitions": "3"})
    repartitioned = assign_slots(
        assign_shards(documents.repartition(5), build_uniform_layout(3, 2, 1, 2))
    ).collect()
    assert {(row.doc_id, row.shard, row.slot) for row in repartitioned} == {
        (row.doc_id, row.shard, row.slot) for row in actual
    }

    write_shards(sharded, str(tmp_path / "shards"))
    for shard, size in Counter(row.shard for row in actual).items():
        files = sorted(tmp_path.glob(f"shards/*/*/shard={shard}/*.parquet"))
        assert [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ] == list(range(size))


def test_handles_empty_input_and_rejects_invalid_layouts(spark):
    assert (
        assign_slots(
            assign_shards(
                spark.createDataFrame([], DOCUMENTS_SCHEMA), build_uniform_layout(24)
            )
        ).collect()
        == []
    )
    with pytest.raises(JobError, match="open shard"):
        compute_placement("doc_id", build_uniform_layout(0))
    with pytest.raises(JobError, match="room for 32"):
        build_uniform_layout(33)


def test_sample_documents_are_sharded_without_python_udfs(spark, sample_dir):
    result = queries.hash_tree_shards(spark, sample_dir)
    actual = result.collect()
    assert_contiguous_slots(actual)
    assert {row.shard for row in actual} == set(range(24)) and all(
        row.grown_shard in (row.shard, 24) for row in actual
    )
    texts = (
        create_corpus_views(sample_dir)
        .sql("SELECT doc_id, encode(text) FROM documents")
        .fetchall()
    )
    assert {row[:3] for row in actual} == {
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts
    }
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition", get_physical_plan(result)
    )
