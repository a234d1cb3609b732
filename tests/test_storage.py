"""Tests for keyed tables, output overwrites, GeoParquet and the shared checkpoint directory."""

import json
import math
import struct
from dataclasses import replace
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from skytally.errors import JobError
from skytally.functions.polygons import POLYGONS_TYPE
from skytally.sources import keyed_table
from skytally.sources.filesystem import (
    CHECKPOINT_SETTING,
    path_exists,
    get_shared_folder,
)
from skytally.sources.geoparquet import read_geoparquet, write_geoparquet
from skytally.sources.keyed_table import (
    MAX_COMMITS_PER_DAY,
    KeyedTable,
    TableLayout,
    day_of,
    count_commits_to_retain,
)
from skytally.sources.tables import read_validated, write_output
from skytally.sources.wkb import decode_wkb, encode_wkb
from tests.building import box
from tests.comparing import collect_sorted_rows

NOTES_LAYOUT = TableLayout(
    "time bigint, version int, note string",
    key=("time",),
    version=("version",),
    day_rule=day_of("time"),
)
SECONDS_PER_DAY = 86400
SHAPES = [
    ("holed", "Polygon", [[box(0.1, 0.2, 5.0, 5.0), box(1.0, 1.0, 2.0, 2.0)[::-1]]]),
    ("none", None, None),
    ("one part", "MultiPolygon", [[box(-1.0, -1.0, 1e-300, 1.0)]]),
    (
        "two parts",
        "MultiPolygon",
        [[box(0.0, 0.0, 1.0, 1.0)], [box(3.0, 3.0, 4.0, 4.0)]],
    ),
]


@pytest.fixture
def notes(spark):
    return lambda *rows: spark.createDataFrame(list(rows), NOTES_LAYOUT.columns)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), NOTES_LAYOUT)


def reopen_table(table):
    return KeyedTable(table.spark, table.path, table.layout)


def test_new_table_is_empty_and_enforces_schema(table, notes):
    assert table.read().dtypes == notes().dtypes and table.read().collect() == []
    with pytest.raises(JobError, match="other columns"):
        KeyedTable(table.spark, table.path, TableLayout("other int", key=("other",)))


def test_upsert_keeps_highest_version_and_breaks_ties_by_latest_write(table, notes):
    table.upsert(notes((1, 5, "kept"), (2, 5, "first"), (3, 5, "filled")))
    snapshot_df = table.read()
    table.upsert(
        notes(
            (1, 4, "stale"),
            (2, 5, "second"),
            (3, 6, None),
            (2**63 - 1, 0, "far"),
            (-9, 0, "early"),
        )
    )

    assert collect_sorted_rows(reopen_table(table).read(), "note") == [
        (None,),
        ("early",),
        ("far",),
        ("kept",),
        ("second",),
    ]
    assert collect_sorted_rows(snapshot_df, "note") == [
        ("filled",),
        ("first",),
        ("kept",),
    ]


def test_read_filters_by_day_and_key(table, notes):
    table.upsert(notes((1, 0, "a"), (2, 0, "b"), (SECONDS_PER_DAY, 0, "c")))
    table.upsert(notes((2, 1, "B")))
    assert collect_sorted_rows(table.read(["1970-01-02", "1999-01-01"]), "note") == [
        ("c",)
    ]
    assert collect_sorted_rows(
        table.read(matching=notes((2, 0, ""), (SECONDS_PER_DAY, 0, "")).select("time")),
        "note",
    ) == [("B",), ("c",)]


def test_tombstoned_key_stays_deleted_after_compaction(spark, tmp_path, notes):
    table = KeyedTable(spark, str(tmp_path), NOTES_LAYOUT, max_commits=2)
    table.upsert(notes((1, 0, "a"), (2, 0, "b"), (SECONDS_PER_DAY, 0, "c")))
    table.upsert(notes((1, 1, None)).withColumn("withdrawn", lit(True)))
    table.upsert(notes((3, 0, "d")))

    assert [len(commits) for commits in table.commits.values()] == [1, 1]
    assert collect_sorted_rows(table.read(), "note") == [("b",), ("c",), ("d",)]
    assert len(table.unused_folders()) == 3


def test_compaction_skips_large_commit_to_limit_write_amplification(
    spark, tmp_path, notes
):
    table = KeyedTable(spark, str(tmp_path), NOTES_LAYOUT, max_commits=4)
    table.upsert(notes(*((time, 0, "restored") for time in range(100))))
    for batch in range(12):
        table.upsert(notes((batch, 1, "new")))
    assert collect_sorted_rows(reopen_table(table).read().groupBy("note").count()) == [
        ("new", 12),
        ("restored", 88),
    ]
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        <= 100 + 12 * 3
    )


@pytest.mark.parametrize("batches", [1_000, 20_000, 400_000])
def test_rows_written_grow_as_n_log_n_in_batches_per_day(batches):
    commit_sizes, rows_written = [], batches
    for _ in range(batches):
        commit_sizes.append(1)
        if len(commit_sizes) > MAX_COMMITS_PER_DAY:
            num_retained = count_commits_to_retain(commit_sizes)
            commit_sizes[num_retained:] = [sum(commit_sizes[num_retained:])]
            rows_written += commit_sizes[-1]
    assert rows_written <= batches * math.log2(batches)


@pytest.mark.parametrize("last", [0, 1, 2, 3, 511, 512, 1000])
def test_latest_manifest_lookup_uses_logarithmic_existence_checks(
    spark, tmp_path, monkeypatch, last
):
    (tmp_path / "_commits").mkdir()
    for commit_id in range(last + 1):
        (tmp_path / "_commits" / f"{commit_id:010d}.json").write_text(
            json.dumps({"columns": f"c{commit_id} int"})
        )
    path_exists_spy = Mock(wraps=path_exists)
    monkeypatch.setattr(keyed_table, "path_exists", path_exists_spy)

    assert KeyedTable.declared_columns(spark, str(tmp_path)) == f"c{last} int"
    assert path_exists_spy.call_count <= 2 * last.bit_length() + 2


def test_upsert_skips_replayed_batch(table, notes):
    table.upsert(notes((1, 0, "once")), batch="7")
    reopen_table(table).upsert(notes((1, 0, "twice")), batch="7")
    assert collect_sorted_rows(reopen_table(table).read(), "note") == [("once",)]


def test_rewrite_updates_only_affected_day_partitions(table, notes):
    table.rewrite(notes((1, 0, "a"), (1, 1, "A"), (SECONDS_PER_DAY, 0, "c")))
    second_day_commits = table.commits["1970-01-02"]
    assert table.rewrite(notes((2, 0, "late"))) == ["1970-01-01"]
    assert table.commits["1970-01-02"] == second_day_commits
    assert collect_sorted_rows(table.read(), "note") == [("A",), ("c",), ("late",)]


@pytest.mark.parametrize("layout", [NOTES_LAYOUT, replace(NOTES_LAYOUT, day_rule=None)])
def test_rewrite_handles_null_keys_duplicates_invalid_timestamps_and_empty_input(
    spark, tmp_path, notes, layout
):
    table = KeyedTable(spark, str(tmp_path), layout)
    assert table.rewrite(notes()) == []
    table.rewrite(
        notes(
            (None, 0, "old"),
            (1, 5, "first"),
            (2, 1, "copy"),
            (2, 1, "copy"),
            (2**63 - 1, 0, "far"),
        )
    )
    table.rewrite(
        notes(
            (None, 1, "no key"),
            (1, 5, "second"),
            (2, None, "no version"),
            (-9, 0, None),
        )
    )
    assert table.rewrite(notes()) == []
    assert collect_sorted_rows(table.read(), "note") == [
        (None,),
        ("copy",),
        ("far",),
        ("no key",),
        ("second",),
    ]


@pytest.mark.parametrize("write", [KeyedTable.upsert, KeyedTable.rewrite])
def test_interrupted_write_is_not_visible_and_can_be_retried(
    table, notes, monkeypatch, write
):
    def fail_commit(*_):
        raise OSError("stopped after the data files were written")

    table.upsert(notes((1, 0, "old")))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(keyed_table, "create_json", fail_commit)
        write(table, notes((1, 1, "new")))
    assert collect_sorted_rows(reopen_table(table).read(), "note") == [("old",)]
    write(reopen_table(table), notes((1, 1, "new")))
    assert collect_sorted_rows(reopen_table(table).read(), "note") == [("new",)]


def test_concurrent_writer_fails_on_commit_conflict(table, notes):
    concurrent_writer = reopen_table(table)
    table.upsert(notes((1, 0, "first")))
    with pytest.raises(JobError, match="exists already"):
        concurrent_writer.upsert(notes((2, 0, "second")))


def test_write_output_overwrites_only_target_path(spark, tmp_path):
    (tmp_path / "mine.txt").write_text("kept")
    write_output(spark.range(5), str(tmp_path), "numbers")
    assert write_output(spark.range(2), str(tmp_path), "numbers").count() == 2
    assert (tmp_path / "mine.txt").read_text() == "kept"
    with pytest.raises(JobError, match="lacks the columns name"):
        read_validated(spark, f"{tmp_path}/numbers", "id bigint, name string")


def test_geoparquet_round_trips_and_overwrites_larger_output(spark, tmp_path):
    folder = tmp_path / "with space"
    shapes_df = spark.createDataFrame(
        SHAPES, f"name string, geometry_type string, polygons {POLYGONS_TYPE}"
    )
    assert write_geoparquet(shapes_df, str(folder), vertices_per_file=10) == 4
    assert (
        collect_sorted_rows(read_geoparquet(spark, str(folder), "name string"))
        == SHAPES
    )

    assert write_geoparquet(shapes_df.filter("name = 'holed'"), str(folder)) == 1
    assert (
        collect_sorted_rows(read_geoparquet(spark, str(folder), "name string"))
        == SHAPES[:1]
    )
    footers = [
        json.loads(pq.read_schema(file).metadata[b"geo"]) for file in folder.iterdir()
    ]
    assert len(footers) == 3
    for footer in footers:
        column_metadata = footer["columns"][footer["primary_column"]]
        assert (column_metadata["encoding"], column_metadata["crs"]["id"]["code"]) == (
            "WKB",
            "CRS84",
        )


def test_wkb_conforms_to_standard_in_both_byte_orders():
    triangle = [[0.0, 0.0], [1.0, 0.0], [0.0, 2.0], [0.0, 0.0]]
    coordinates = [coordinate for vertex in triangle for coordinate in vertex]
    assert encode_wkb("Polygon", [[triangle]]) == struct.pack(
        "<BIII8d", 1, 3, 1, 4, *coordinates
    )
    assert decode_wkb(struct.pack(">BIII8d", 0, 3, 1, 4, *coordinates)) == (
        "Polygon",
        [[triangle]],
    )
    with pytest.raises(ValueError, match="WKB type 1"):
        decode_wkb(struct.pack("<BI2d", 1, 1, 0, 0))


def test_cluster_requires_configured_checkpoint_directory():
    def make_cluster_session(conf):
        checkpoint_dirs = [None]
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: checkpoint_dirs[-1],
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        get_shared_folder(make_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(JobError, match=CHECKPOINT_SETTING):
        get_shared_folder(make_cluster_session({}))
