"""Query plan scalability tests: scan pruning, shuffle counts, JVM-only execution and hot key distribution."""

import re
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import broadcast, expr, spark_partition_id

from skytally.dashboard.recent import RecentActivity
from skytally.dataset import Dataset
from skytally.ingest.reports import REPORT_ORDER, deduplicate_reports
from skytally.operators.reuse import BROADCAST_LIMIT_SETTING, prepare_lookup
from skytally.plans.state import compact_log
from skytally.plans.transform import TransformOutputs, run_transform
from skytally.registry import get_queries
from skytally.streaming import transition_log
from skytally.tracks.points import build_tracks, flown_legs
from skytally.traffic.transitions import find_transitions
from skytally.traffic.visits import find_visits
from tests.building import MIDNIGHT_EPOCH, make_airspace, report, make_report_log
from tests.comparing import collect_sorted_rows

QUERIES = get_queries()


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written(monkeypatch):
    """Capture the last DataFrame written to each Parquet path."""
    df_by_path = {}
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        df_by_path[path] = writer._df
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return df_by_path


def create_single_aircraft_log(spark, num_rows, seconds_expr):
    """Build a synthetic log with time offsets from `seconds_expr`, a SQL expression over `ingest_seq`."""
    time_columns = dict.fromkeys(
        ["last_contact", "time_position"], expr(seconds_expr) + MIDNIGHT_EPOCH
    )
    template_df = make_report_log(spark, [report("a", 0, 1.0, 1.0)]).drop("ingest_seq")
    return (
        spark.range(num_rows)
        .toDF("ingest_seq")
        .crossJoin(broadcast(template_df))
        .withColumns(time_columns)
    )


def count_rows_per_file(folder):
    return [pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet")]


def count_shuffles(plan):
    return len(re.findall(r"- Exchange ", plan))


def get_scanned_columns(plan):
    return set(re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]))


def test_bbox_filter_is_pushed_down_to_scan(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["bbox_filter"](spark, sample_dir))
    assert (
        "GreaterThanOrEqual(latitude,24.5)" in plan
        and "LessThanOrEqual(longitude,-66.9)" in plan
    )
    assert count_shuffles(plan) == 0 and len(get_scanned_columns(plan)) == 6


@pytest.mark.parametrize(
    ("name", "most_shuffles", "further_columns"),
    [
        ("region_transitions", 3, {"callsign"}),
        ("region_visits", 3, set()),
        ("latest_by_callsign", 2, {"callsign", "on_ground"}),
        ("track_resample", 2, {"geo_altitude"}),
    ],
)
def test_core_plans_prune_columns_and_stay_in_jvm(
    spark, sample_dir, plan_of, name, most_shuffles, further_columns
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    required_columns = {
        "ingest_seq",
        "icao24",
        "last_contact",
        "time_position",
        "longitude",
        "latitude",
    }
    assert get_scanned_columns(plan) == required_columns | further_columns
    assert count_shuffles(plan) <= most_shuffles and plan.count("FileScan") == 1
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition|rangepartitioning", plan
    )


def test_reports_are_partially_deduplicated_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(
        deduplicate_reports(Dataset(spark, sample_dir).table("state_reports"))
    )
    assert re.search(r"Exchange.*WindowGroupLimit.*Partial", plan, re.DOTALL)


def test_map_sample_reuses_exchange_for_sampling_and_counting(
    spark, sample_dir, plan_of
):
    sample_df = QUERIES["map_sample"](spark, sample_dir)
    assert sample_df.collect()
    assert re.search(r"ReusedExchange.*hashpartitioning\(icao24", plan_of(sample_df))


def test_compacted_state_table_is_labelled_without_shuffle(
    spark, sample_dir, tmp_path, plan_of
):
    dataset = Dataset(spark, sample_dir)
    states_df = compact_log(dataset.table("state_reports"), str(tmp_path)).read()
    assert count_shuffles(plan_of(dataset.airspace.enrich(states_df))) == 0


def test_compaction_deduplicates_and_partitions_in_one_shuffle(
    spark, tmp_path, as_if_large, written, plan_of
):
    ten_day_log_df = create_single_aircraft_log(spark, 1440, "ingest_seq * 600")
    for run_number in (1, 2):
        compact_log(ten_day_log_df, str(tmp_path))
        assert count_shuffles(plan_of(written[str(tmp_path)])) == 1
        assert len(count_rows_per_file(tmp_path)) <= run_number * 2 * 10


def test_compaction_splits_skewed_day_and_deduplicates_hot_key_before_shuffle(
    spark, tmp_path, as_if_large, written, plan_of
):
    table = compact_log(
        create_single_aircraft_log(spark, 60_000, "least(ingest_seq, 19999)"),
        str(tmp_path),
    )
    assert collect_sorted_rows(table.read(), "count(*)", "max(ingest_seq)") == [
        (20_000, 59_999)
    ]
    assert max(count_rows_per_file(tmp_path)) < 20_000 / 4
    assert re.search(
        r"Exchange.*WindowGroupLimit.*Partial",
        plan_of(written[str(tmp_path)]),
        re.DOTALL,
    )


def test_transition_log_writes_balanced_files_without_extra_shuffle(
    spark, tmp_path, configure, written, plan_of
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    log = transition_log.TransitionLog(spark, str(tmp_path), make_airspace(spark))
    log.apply(
        create_single_aircraft_log(spark, 60_000, "least(ingest_seq, 19999) * 20")
    )
    assert count_shuffles(plan_of(written[f"{tmp_path}/reports"])) == 0
    rows_per_file = count_rows_per_file(tmp_path / "reports")
    assert (
        sum(rows_per_file) == 20_000
        and max(rows_per_file) < 20_000 / 4
        and len(rows_per_file) < 15
    )


def test_only_potential_updates_are_shuffled_with_stored_reports(
    spark, airspace, tmp_path, monkeypatch
):
    mark_current_spy = Mock(wraps=transition_log._mark_current)
    monkeypatch.setattr(transition_log, "_mark_current", mark_current_spy)
    log = transition_log.TransitionLog(spark, str(tmp_path), airspace)
    log.apply(
        make_report_log(spark, [report("a", second, 1.0, 1.0) for second in range(3)])
    )
    log.apply(
        make_report_log(
            spark, [report("a", second, 15.0, 1.0) for second in range(2, 100)], first=3
        )
    )
    assert collect_sorted_rows(
        mark_current_spy.call_args.args[0].groupBy("origin").count()
    ) == [("arrived", 1), ("stored", 3)]
    assert collect_sorted_rows(
        log.result(), "last_contact", "ident_prev", "ident_new"
    ) == [(MIDNIGHT_EPOCH + 2, "ZAB", "ZBW")]


def test_positions_are_labelled_after_shuffle_and_written_in_track_order(
    spark, tmp_path, written, plan_of
):
    run_transform(
        create_single_aircraft_log(spark, 288, "(287 - ingest_seq) * 600"),
        make_airspace(spark),
        str(tmp_path),
    )
    plan = plan_of(written[f"{tmp_path}/positions"])
    assert count_shuffles(plan) == 1 and re.search(
        r"BroadcastHashJoin \[_row.*- Exchange ", plan, re.DOTALL
    )
    times_per_file = [
        pq.read_table(file)["time_position"].to_pylist()
        for file in tmp_path.glob("positions/*/*.parquet")
    ]
    assert len(times_per_file) == 2 and all(
        times == sorted(times) for times in times_per_file
    )


def test_lookup_is_broadcast_only_within_size_limit(spark, configure, plan_of):
    configure({BROADCAST_LIMIT_SETTING: "6400"})
    assert "BroadcastHashJoin" in plan_of(
        spark.range(10**9).join(prepare_lookup(spark.range(100)), "id")
    )
    assert "Broadcast" not in plan_of(
        spark.range(10**9).join(prepare_lookup(spark.range(101)), "id")
    )


@pytest.mark.parametrize(
    "operator", [find_transitions, find_visits, build_tracks, flown_legs]
)
def test_skewed_aircraft_key_is_distributed_across_tasks(spark, as_if_large, operator):
    skewed_df = spark.range(40_000).selectExpr(
        "if(id < 0, 'other', 'only') AS icao24",
        "id * 60 AS time_position",
        "id * 60 AS last_contact",
        "string(id % 2) AS ident",
        "'TST1' AS callsign",
        "id % 2 / 100 AS longitude",
        "0D AS latitude",
        "false AS on_ground",
    )
    rows_per_task = [
        row["count"]
        for row in operator(skewed_df).groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) >= 39_999 and max(rows_per_task) < sum(rows_per_task) / 4


def test_aircraft_with_stale_position_time_is_distributed_across_tasks(
    spark, as_if_large, plan_of
):
    columns = (
        "if(id < 0, 'other', 'only') AS icao24",
        "least(id, 7) AS time_position",
        "id * 60 AS last_contact",
    )
    stale_df = spark.range(40_000).selectExpr(
        *columns, "string(id % 2) AS ident", "'TST1' AS callsign"
    )
    stale_df = REPORT_ORDER.vouch_for(stale_df, source=stale_df)
    rows_per_task = [
        row["count"]
        for row in find_transitions(stale_df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(rows_per_task) == 39_999 and max(rows_per_task) < sum(rows_per_task) / 4

    points_df = build_tracks(
        stale_df.selectExpr("*", "0D AS longitude", "0D AS latitude")
    )
    assert re.search(
        r"Exchange.*WindowGroupLimit.*Partial", plan_of(points_df), re.DOTALL
    )
    assert collect_sorted_rows(points_df, "count(*)", "max(last_contact)") == [
        (8, 39_999 * 60)
    ]


def test_recent_activity_prunes_unrelated_day_partitions(
    spark, airspace, tmp_path, plan_of
):
    daily_reports = [
        report("a", day * 86400 + 1000, 15.0 if day % 2 else 1.0, 1.0)
        for day in range(9)
    ]
    sparse_reports = [
        report("b", 0, time_position=None),
        report("b", 2 * 86400 + 1000, 41.0, 1.0),
    ]
    run_transform(
        make_report_log(spark, daily_reports + sparse_reports), airspace, str(tmp_path)
    )
    for file in tmp_path.glob("*/fix_day=*/*.parquet"):
        if file.parent.name not in ("fix_day=2025-03-11", "fix_day=2025-03-17"):
            file.write_text("made unreadable on purpose")

    outputs = TransformOutputs(spark, str(tmp_path))
    activity = RecentActivity(
        outputs.positions(), outputs.transitions(), scopes=outputs.region_scopes()
    )
    assert re.search(r"PartitionFilters: \[[^]]*fix_day", plan_of(activity.positions()))
    summary_df = activity.summary(activity.aircraft())
    counts = collect_sorted_rows(
        summary_df, "selected_ident", "entrances", "entered + exited + neither"
    )
    assert counts == [("ZAB", 1, 1), ("ZBW", 0, 1), ("ZFW", 0, 1)]
