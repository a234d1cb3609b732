"""Verify that streaming output matches batch results regardless of arrival order, batch boundaries, stops or crashes."""

import os
import random
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skytally import schemas
from skytally.dataset import Dataset
from skytally.sources.keyed_table import KeyedTable
from skytally.sources.landing import read_parquet_stream, read_response_stream
from skytally.sources.tables import TABLE_SCHEMAS, table_path
from skytally.sources.topics import FolderTopic
from skytally.streaming.aircraft import ContactSessions, LatestPositions
from skytally.streaming.boards import RegionBoards
from skytally.streaming.consumer import LabellingConsumer, StateConsumer
from skytally.streaming.producer import publish_responses
from skytally.streaming.runner import STOP_SIGNALS
from skytally.streaming.topic_health import TopicHealth
from skytally.streaming.traffic import CruisingGrid, SlidingActivity
from skytally.streaming.transition_log import TransitionLog
from tests.building import (
    MIDNIGHT_EPOCH,
    make_arrow_table,
    make_dataframe,
    make_message,
    report,
    make_report_log,
    response,
)
from tests.comparing import (
    assert_matches_reference_sql,
    collect_sorted_rows,
    run_reference_sql,
)

SECONDS_PER_DAY = 86400
IN_ZAB = (1.0, 1.0)
IN_ZBW = (15.0, 5.0)
IN_ZDC = (5.0, 15.0)

# Streaming table name -> (source table, job class, whether the job needs regions, table writes per batch).
STREAMING_JOBS = {
    "message_ingest": ("topic_messages", StateConsumer, False, 2),
    "stream_enrich": ("topic_messages", LabellingConsumer, True, 2),
    "stream_topic_health": ("topic_messages", TopicHealth, False, 1),
    "stream_transitions": ("state_reports", TransitionLog, True, 4),
    "stream_latest_positions": ("state_reports", LatestPositions, True, 1),
    "stream_recent_activity": ("state_reports", SlidingActivity, True, 2),
    "stream_contact_sessions": ("state_reports", ContactSessions, False, 2),
    "stream_cruising_density": ("state_reports", CruisingGrid, False, 2),
}


def write_landing_file(folder, table_name, rows):
    """Add a Parquet file to a landing folder atomically by writing a temporary file and renaming it."""
    folder.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), folder / "_draft")
    (folder / "_draft").rename(folder / f"{len(list(folder.iterdir()))}.parquet")


def inject_failure_after_writes(patch, writes):
    """Patch `KeyedTable.upsert` to raise immediately after the given number of writes."""
    original_upsert = KeyedTable.upsert
    completed_writes = []

    def failing_upsert(*args):
        original_upsert(*args)
        completed_writes.append(True)
        if len(completed_writes) == writes:
            raise OSError("crashed on purpose")

    patch.setattr(KeyedTable, "upsert", failing_upsert)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_matches_reference_sql_with_unordered_input_and_crash_after_each_write(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    source_table, job_class, needs_regions, writes_per_batch = STREAMING_JOBS[name]
    job_kwargs = (
        {"airspace": Dataset(spark, awkward_dir).airspace} if needs_regions else {}
    )
    create_job = partial(job_class, spark, f"{tmp_path}/job", **job_kwargs)
    stream_df = read_parquet_stream(
        spark, f"{tmp_path}/landing", TABLE_SCHEMAS[source_table]
    )
    rows = pq.read_table(table_path(awkward_dir, source_table)).to_pylist()
    random.Random(name).shuffle(rows)

    for batch in range(writes_per_batch + 1):
        write_landing_file(
            tmp_path / "landing", source_table, rows[batch :: writes_per_batch + 1]
        )
        if batch:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="on purpose"
            ):
                inject_failure_after_writes(patch, writes=batch)
                create_job().run(stream_df)
        create_job().run(stream_df)
    result_df = (
        create_job().result().select(*run_reference_sql(name, awkward_dir).columns)
    )
    assert assert_matches_reference_sql(result_df, name, awkward_dir) > 0


def test_late_and_corrected_reports_update_transitions_across_days(
    spark, airspace, tmp_path
):
    log = TransitionLog(spark, str(tmp_path), airspace)

    def apply_and_collect(first_seq, *reports):
        log.apply(make_report_log(spark, reports, first_seq))
        return collect_sorted_rows(
            log.result(),
            f"(last_contact - {MIDNIGHT_EPOCH}) div {SECONDS_PER_DAY}",
            "ident_prev",
            "ident_new",
        )

    initial_reports = [
        report("a", day * SECONDS_PER_DAY, *point)
        for day, point in [(0, IN_ZDC), (1, IN_ZAB), (2, IN_ZAB), (9, IN_ZBW)]
    ]
    assert apply_and_collect(0, *initial_reports) == [
        (1, "ZDC", "ZAB"),
        (9, "ZAB", "ZBW"),
    ]
    late_report = report("a", 5 * SECONDS_PER_DAY, *IN_ZBW)
    assert apply_and_collect(10, late_report) == [(1, "ZDC", "ZAB"), (5, "ZAB", "ZBW")]
    null_time_correction = late_report | {"time_position": None}
    assert apply_and_collect(30, null_time_correction) == [
        (0, "ZBW", "ZDC"),
        (1, "ZDC", "ZAB"),
        (9, "ZAB", "ZBW"),
    ]
    assert apply_and_collect(20, late_report) == [
        (0, "ZBW", "ZDC"),
        (1, "ZDC", "ZAB"),
        (9, "ZAB", "ZBW"),
    ]


def test_transition_log_handles_null_keys_duplicates_and_empty_batch(
    spark, airspace, tmp_path
):
    log = TransitionLog(spark, str(tmp_path), airspace)

    def apply_and_collect(first_seq, *reports):
        batch_df = make_report_log(spark, reports, first_seq)
        log.apply(batch_df.union(batch_df))
        return collect_sorted_rows(
            log.result(),
            "icao24",
            f"time_position - {MIDNIGHT_EPOCH}",
            "ident_prev",
            "ident_new",
        )

    null_key_reports = [report(None, 0, *IN_ZAB), report(None, 9, *IN_ZBW)]
    first_result = apply_and_collect(
        0,
        *null_key_reports,
        report("a", 0, *IN_ZAB),
        report("a", 5, *IN_ZBW, last_contact=None),
    )
    assert (
        first_result
        == [(None, 9, "ZAB", "ZBW"), ("a", 5, "ZAB", "ZBW")]
        == apply_and_collect(10)
    )
    second_result = apply_and_collect(
        20, report("a", 5, *IN_ZDC, last_contact=None), report("a", 7, *IN_ZAB)
    )
    assert second_result == [
        (None, 9, "ZAB", "ZBW"),
        ("a", 5, "ZAB", "ZDC"),
        ("a", 7, "ZDC", "ZAB"),
    ]


def test_late_report_merges_sessions_across_midnight(spark, tmp_path):
    sessions = ContactSessions(spark, str(tmp_path))
    sessions.apply(
        make_report_log(
            spark,
            [report("a", -300), report("a", 300, on_ground=True), report("b", 601)],
        )
    )
    assert collect_sorted_rows(sessions.result(), "icao24", "ending") == [
        ("a", "landed"),
        ("a", "lost"),
        ("b", "open"),
    ]
    sessions.apply(make_report_log(spark, [report("a", 0)], first=9))
    assert collect_sorted_rows(sessions.result(), "icao24", "reports", "ending") == [
        ("a", 3, "landed"),
        ("b", 1, "open"),
    ]


def test_future_timestamp_does_not_drop_subsequent_messages(spark, tmp_path):
    stream_df = read_parquet_stream(spark, f"{tmp_path}/landing", schemas.MESSAGES)
    for offsets in ([0, 30 * SECONDS_PER_DAY], range(1, 51), range(51, 101)):
        write_landing_file(
            tmp_path / "landing",
            "topic_messages",
            [make_message(offset, report("a", offset)) for offset in offsets],
        )
        TopicHealth(spark, f"{tmp_path}/job").run(stream_df)
    assert collect_sorted_rows(
        TopicHealth(spark, f"{tmp_path}/job").result(), "sum(deliveries)"
    ) == [(102,)]


@pytest.mark.parametrize(
    ("job", "column"), [(TransitionLog, "track_day"), (ContactSessions, "final_day")]
)
def test_batch_does_not_scan_unrelated_day_partitions(
    spark, airspace, tmp_path, monkeypatch, job, column
):
    streaming_job = (
        job(spark, str(tmp_path), airspace)
        if job is TransitionLog
        else job(spark, str(tmp_path))
    )
    streaming_job.apply(
        make_report_log(
            spark, [report("a", day * SECONDS_PER_DAY, *IN_ZAB) for day in range(12)]
        )
    )
    original_scan = KeyedTable._scan
    scanned_days = set()

    def scan_spy(table, partitions):
        scanned_days.update(partitions if table.layout.day_column == column else ())
        return original_scan(table, partitions)

    monkeypatch.setattr(KeyedTable, "_scan", scan_spy)
    streaming_job.apply(
        make_report_log(
            spark, [report("a", 2 * SECONDS_PER_DAY + 9, *IN_ZBW)], first=20
        )
    )
    assert len(scanned_days) == 3


def test_correction_rewinds_anchor_time_and_adds_older_rows_to_boards(
    spark, airspace, tmp_path
):
    latest_report = report("b", 2 * SECONDS_PER_DAY, *IN_ZAB)
    boards = RegionBoards(spark, str(tmp_path), airspace)
    boards.restore(
        make_dataframe(
            spark,
            "stored_states",
            [report("a", 0, *IN_ZAB), report("a", 61, *IN_ZBW), latest_report],
        )
    )
    assert collect_sorted_rows(boards.result()) == []
    boards.apply(
        make_dataframe(
            spark,
            "topic_messages",
            [make_message(0, latest_report | {"on_ground": True})],
        )
    )
    board_rows = collect_sorted_rows(
        boards.result(), "selected_ident", "board", "board_time"
    )
    assert board_rows == [("ZAB", "exit", "00:01:01"), ("ZBW", "entrance", "00:01:01")]


def test_landing_files_with_same_mtime_get_distinct_offsets(spark, airspace, tmp_path):
    (tmp_path / "responses").mkdir()
    for poll_id in (928, 3880):
        file = tmp_path / "responses" / f"poll-{poll_id:06d}.json"
        file.write_text(response(poll_id, 0, [report("a", poll_id, *IN_ZAB)])["body"])
        os.utime(file, (1000, 1000))
    topic = FolderTopic(f"{tmp_path}/topic")
    consumer = LabellingConsumer(spark, f"{tmp_path}/job", airspace)
    publish_responses(
        read_response_stream(spark, f"{tmp_path}/responses"),
        topic,
        f"{tmp_path}/progress",
    )
    consumer.consume(topic.read(spark))
    assert collect_sorted_rows(consumer.result(), "msg_offset") == [(928,), (3880,)]


def test_correction_removes_empty_hex_cell(spark, tmp_path):
    grid = CruisingGrid(spark, str(tmp_path))
    cruising_report = report("a", 0, -100.0, 40.0, geo_altitude=11000.0)
    grid.apply(make_report_log(spark, [cruising_report]))
    assert collect_sorted_rows(grid.result(), "reports") == [(1,)]
    grid.apply(
        make_report_log(spark, [cruising_report | {"geo_altitude": None}], first=1)
    )
    assert collect_sorted_rows(grid.result()) == []


def test_consumer_handles_out_of_range_contact_times(spark, tmp_path):
    contact_times = [-(2**63), MIDNIGHT_EPOCH, MIDNIGHT_EPOCH * 1000, 2**63 - 1]
    messages = [
        make_message(offset, report("a", 0, last_contact=timestamp))
        for offset, timestamp in enumerate(contact_times)
    ]
    consumer = StateConsumer(spark, str(tmp_path))
    consumer.apply(make_dataframe(spark, "topic_messages", messages))
    assert collect_sorted_rows(consumer.result(), "last_contact") == [
        (timestamp,) for timestamp in contact_times
    ]


@pytest.mark.parametrize("stop_signal", STOP_SIGNALS)
def test_consumer_drains_pending_messages_on_shutdown(spark, tmp_path, stop_signal):
    class InterruptedConsumer(StateConsumer):
        def apply(self, df, batch=None):
            if batch.endswith("/0"):
                write_landing_file(
                    topic_dir,
                    "topic_messages",
                    [
                        make_message(2, report("a", 0, callsign="TST1")),
                        make_message(3, report("b", 0)),
                    ],
                )
                os.kill(os.getpid(), stop_signal)
            super().apply(df, batch)

    topic_dir = tmp_path / "topic"
    write_landing_file(
        topic_dir,
        "topic_messages",
        [make_message(0, report("a", 0)), make_message(1, "{cut off on purpose")],
    )
    consumer = InterruptedConsumer(spark, f"{tmp_path}/consumer")
    consumer.run(FolderTopic(str(topic_dir)).subscribe(spark), every="1 day")
    assert collect_sorted_rows(consumer.result(), "icao24", "callsign") == [
        ("a", "TST1"),
        ("b", None),
    ]
    assert consumer.counts == {"written": 3, "rejected": 1}
    assert collect_sorted_rows(
        consumer.rejects.read(), "string(msg_value)", "reason"
    ) == [("{cut off on purpose", "malformed")]


def test_producer_resumes_without_data_loss_or_duplicates(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    responses_df = read_parquet_stream(
        spark, f"{tmp_path}/landing", schemas.RESPONSES, files_per_batch=1
    )
    publish = partial(publish_responses, responses_df, topic, f"{tmp_path}/progress")
    reports = [report(f"a{i}", 0) for i in range(12)]

    write_landing_file(
        tmp_path / "landing", "poll_responses", [response(1, 0, reports)]
    )
    write_landing_file(
        tmp_path / "landing", "poll_responses", [response(2, 90, reports, status=503)]
    )
    assert (publish(), publish()) == (12, 0)
    write_landing_file(
        tmp_path / "landing", "poll_responses", [response(3, 180, reports[:5])]
    )
    assert publish() == 5

    published = collect_sorted_rows(
        topic.read(spark), "string(msg_key)", "msg_partition"
    )
    assert len(published) == 17 and len(set(published)) == 12
    assert {partition for _, partition in published} == {0, 1, 2}
