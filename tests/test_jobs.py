"""End-to-end tests that run the jobs through the CLI."""

import json
import os

import pyarrow.parquet as pq
import pytest

from skytally.cli.main import build_parser, main
from skytally.operators.reuse import BROADCAST_LIMIT_SETTING, DEFAULT_BROADCAST_LIMIT
from skytally.plans.transform import TransformOutputs, run_transform
from skytally.traffic.transitions import find_transitions
from tests.building import (
    SHAPES,
    make_airspace,
    make_arrow_table,
    box,
    make_download,
    features,
    make_dataframe,
    geometry,
    with_ingest_seq,
    report,
    response,
    write_tables,
)
from tests.comparing import collect_sorted_rows
from tests.one_hour import ONE_HOUR_REPORTS

ONE_HOUR_COUNTS = {"positions": 9, "transitions": 5, "region_metrics": 3}


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands `@` to the input directory and returns the job's counts or raw stdout."""
    updated_shapes = SHAPES | {"ZAB": geometry([box(0, 0, 2.5, 10)])}
    write_tables(
        tmp_path,
        state_reports=with_ingest_seq([*ONE_HOUR_REPORTS, ONE_HOUR_REPORTS[0]]),
        stored_states=[
            ONE_HOUR_REPORTS[0],
            ONE_HOUR_REPORTS[1] | {"callsign": None},
            report("b", 0),
        ],
        airspace_features=features(),
        boundary_files=[
            make_download(1, features()),
            make_download(2, features(updated_shapes)),
            make_download(3, None),
        ],
    )

    def run_job(command, status=0):
        capsys.readouterr()
        assert (
            main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
            == status
        )
        stdout = capsys.readouterr().out
        return json.loads(stdout) if stdout.startswith("{") else stdout

    return run_job


@pytest.mark.parametrize("broadcast_limit", [DEFAULT_BROADCAST_LIMIT, 0])
def test_transform_preserves_null_keys_duplicates_and_overlaps(
    spark, tmp_path, configure, broadcast_limit
):
    configure({BROADCAST_LIMIT_SETTING: str(broadcast_limit)})
    airspace = make_airspace(spark, SHAPES | {"ZHU": geometry([box(0, 0, 2, 2)])})
    incomplete_reports = [
        report(None, 0, 1.0, 1.0),
        report("a", 1),
        report("a", 2, 15.0, 1.0, time_position=None),
    ]
    reports_df = make_dataframe(
        spark, "stored_states", incomplete_reports + [report("a", 90_000, 3.0, 3.0)] * 2
    )
    assert run_transform(reports_df, airspace, str(tmp_path)) == {
        "positions": 6,
        "transitions": 3,
        "region_metrics": 3,
    }

    outputs = TransformOutputs(spark, str(tmp_path))
    positions_df = airspace.enrich(reports_df)
    assert collect_sorted_rows(
        outputs.positions().drop("fix_day")
    ) == collect_sorted_rows(positions_df)
    assert collect_sorted_rows(
        outputs.transitions().drop("fix_day")
    ) == collect_sorted_rows(find_transitions(positions_df))
    assert not any(
        run_transform(
            make_dataframe(spark, "stored_states", []), airspace, str(tmp_path)
        ).values()
    )


def test_transform_then_maps_and_dashboard(run, spark, tmp_path):
    transform_command = "transform --reports @state_reports.parquet --features @airspace_features.parquet --out @out"
    assert run(f"{transform_command} --drop-exit-only") == ONE_HOUR_COUNTS | {
        "region_metrics": 2
    }
    assert run(transform_command) == ONE_HOUR_COUNTS
    assert {
        name: spark.read.parquet(f"{tmp_path}/out/{name}").count()
        for name in ONE_HOUR_COUNTS
    } == ONE_HOUR_COUNTS

    assert run("maps --transformed @out --out @maps") == {
        "aircraft": 3,
        "legend": 2,
        "density": 1,
        "region": 3,
    }
    assert "properties" in pq.read_table(tmp_path / "out/region_metrics").column_names
    run("dashboard --transformed @out --out @view")
    exit_rows = [
        row
        for file in sorted(tmp_path.glob("view/exits/*.parquet"))
        for row in pq.read_table(file).to_pylist()
    ]
    assert [(row["selected_ident"], row["board_rank"]) for row in exit_rows] == [
        ("ZAB", 1),
        ("ZAB", 2),
        ("ZBW", 1),
    ]
    output = run("dashboard --transformed @out --out @view --region ZAB --window 299")
    assert "ZAB" in output and "ZBW" not in output
    run("dashboard --transformed @out --out @view --region zab", status=1)
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/view/exits"), "callsign"
    ) == [("TST1",)]


def test_feed_job_processes_new_documents_incrementally(run, tmp_path):
    def write_document(name, text, mtime):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
        os.utime(tmp_path / name, (mtime, mtime))

    feed_command = (
        "feed --documents --responses @responses --downloads @downloads --folder @feed"
    )
    write_document(
        "downloads/edition.json", make_download(1, features())["body"], mtime=1000
    )
    write_document("downloads/cut-off-on-purpose.json", '{"features": [', mtime=2000)
    misplaced_report = ONE_HOUR_REPORTS[0] | {"longitude": 41.0}
    write_document(
        "responses/z.json",
        response(1, 0, [misplaced_report, ONE_HOUR_REPORTS[1], report(None, 0)])[
            "body"
        ],
        mtime=1000,
    )
    initial_counts = run(feed_command)
    assert (
        initial_counts["published"],
        initial_counts["written"],
        initial_counts["rejected"],
        initial_counts["transitions"],
    ) == (3, 2, 1, 1)

    write_document(
        "responses/a.json", response(2, 0, ONE_HOUR_REPORTS)["body"], mtime=2000
    )
    assert (
        run(feed_command)
        == {"published": 9, "written": 9, "rejected": 0} | ONE_HOUR_COUNTS
    )
    assert (
        run(feed_command)
        == {"published": 0, "written": 0, "rejected": 0} | ONE_HOUR_COUNTS
    )


def test_replayed_log_is_consumed_compacted_and_transformed(run):
    run("republish --reports @state_reports.parquet --topic @topic")
    consume_command = "consume --topic @topic --folder @consumer"
    assert run(f"{consume_command} --restore @stored_states.parquet") == {
        "written": 10,
        "rejected": 0,
    }
    assert run(consume_command) == {"written": 0, "rejected": 0}
    tidy_result = run("tidy --states @consumer/states")
    assert (tidy_result["compacted_days"], len(tidy_result["unused_folders"])) == (
        ["2025-03-09"],
        2,
    )
    transform_counts = run(
        "transform --reports @consumer/states --features @airspace_features.parquet --out @out"
    )
    assert transform_counts == ONE_HOUR_COUNTS | {"positions": 10}


def test_merge_is_idempotent(run):
    run("republish --reports @state_reports.parquet --topic @topic")
    merge_command = "merge --topic @topic --folder @merged"
    outcome_counts = run(f"{merge_command} --restore @stored_states.parquet")
    assert outcome_counts == {
        "inserted": 7,
        "replayed": 1,
        "updated": 1,
        "untouched": 1,
    }
    assert run(merge_command) == {"replayed": 9, "untouched": 1}


@pytest.mark.parametrize("job", ["label", "follow", "boards"])
def test_region_aware_consumers_write_all_reports(run, job):
    run("republish --reports @state_reports.parquet --topic @topic")
    assert (
        run(
            f"{job} --topic @topic --features @airspace_features.parquet --folder @job"
        )["written"]
        == 10
    )


def test_batch_limit_splits_input_into_micro_batches_without_data_loss(run, tmp_path):
    assert (
        build_parser()
        .parse_args(["consume", "--topic", "t", "--folder", "f"])
        .batch_limit
        == 2000
    )
    run("republish --reports @state_reports.parquet --topic @topic")
    assert run("consume --topic @topic --folder @job --batch-limit 4")["written"] == 10
    assert len(list(tmp_path.glob("job/progress/commits/[0-9]*"))) > 1


def test_watch_job_writes_topic_health_metrics(run, spark, tmp_path):
    run("republish --reports @state_reports.parquet --topic @topic")
    run("watch --topic @topic --folder @job --out @out")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/topic_health"),
        "sum(deliveries)",
        "sum(rejected)",
    ) == [(10, 0)]


def test_compacted_states_are_relabelled_with_latest_boundary_edition(
    run, spark, tmp_path
):
    assert run("compact --reports @state_reports.parquet --states @states") == {
        "days": 1
    }
    assert run("boundaries --downloads @boundary_files.parquet --out @editions") == {
        "features": 8
    }
    input_args = "--reports @states --features @airspace_features.parquet --downloads @boundary_files.parquet"
    assert run(f"relabel {input_args} --out @out") == {"label_changes": 1}
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/label_changes"), "icao24", "old_idents"
    ) == [("a00004", "ZAB")]

    pq.write_table(
        make_arrow_table("boundary_files", [make_download(1, None)]),
        tmp_path / "boundary_files.parquet",
    )
    assert run(f"relabel {input_args} --out @out") == {"label_changes": 0}
    assert (
        spark.read.parquet(f"{tmp_path}/out/positions").filter("ident = 'ZAB'").count()
        == 3
    )


def test_live_and_query_jobs_preserve_other_files_in_output_directory(run, tmp_path):
    (tmp_path / "landing").mkdir()
    pq.write_table(
        make_arrow_table("state_reports", with_ingest_seq(ONE_HOUR_REPORTS)),
        tmp_path / "landing/first.parquet",
    )
    live_command = "live latest --reports @landing --features @airspace_features.parquet --folder @live --out @"
    assert run(live_command) == {"live_latest": 4}
    assert run("query traffic_rates --data @ --out @") == {"traffic_rates": 4}
    assert (tmp_path / "state_reports.parquet").exists()


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        (
            "transform --reports @absent --features @airspace_features.parquet --out @out",
            "Cannot read",
        ),
        (
            "transform --reports @state_reports.parquet --features @stored_states.parquet --out @out",
            "it lacks",
        ),
        ("query bbox_filter --data @ --out @stored_states.parquet", "Cannot write"),
        ("maps --transformed @absent --out @out", "Cannot read"),
        ("tidy --states @absent", "no state table"),
        ("live latest --reports @landing --folder @live", "needs --features"),
        ("query bbox_filter --data @ --model-dir @model", "no model"),
    ],
)
def test_failed_job_logs_error_message(run, caplog, command, complaint):
    run(command, status=1)
    assert complaint in caplog.text
