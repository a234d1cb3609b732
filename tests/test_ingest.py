"""Tests for decoding and publishing reports. All payloads are synthetic, and malformed ones are intentional."""

import json
from collections import defaultdict
from datetime import UTC, datetime
from operator import itemgetter

from skytally.ingest.messages import validate_messages
from skytally.ingest.queries import report_republish
from skytally.ingest.reports import filter_by_box
from skytally.ingest.snapshots import decode_snapshots
from skytally.schemas import MESSAGES, STATE_COLUMNS
from skytally.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    split_into_offset_ranges,
    open_topic,
    to_kafka_records,
)
from skytally.streaming.queries import snapshot_publish
from tests.building import (
    make_dataframe,
    with_ingest_seq,
    make_message,
    report,
    make_report_log,
    response,
    report_to_state,
    write_tables,
)
from tests.comparing import get_reference_rows, collect_sorted_rows

EDGE_CASE_REPORT = report(
    "7301e5",
    0,
    0.1 + 0.2,
    -5e-324,
    callsign='"q\\ \n',
    origin_country="澄洲国 " * 30,
    squawk="0042",
    sensors=[1, None, 1],
    velocity=1.7976931348623157e308,
)


def test_state_vectors_of_any_length_decode_to_one_report_each(spark):
    full_vector = list(report_to_state(EDGE_CASE_REPORT).values())
    body = json.dumps(
        {
            "states": [
                [*full_vector, "extra"],
                full_vector[:2],
                [],
                ["004217", {"a": 1}, True, "n/a", 5],
            ]
        }
    )
    decoded_df = decode_snapshots(
        make_dataframe(spark, "poll_responses", [response(1, 0, body)])
    ).orderBy("vector_pos")
    null_state = dict.fromkeys(STATE_COLUMNS)
    assert [report_to_state(row) for row in decoded_df.collect()] == [
        EDGE_CASE_REPORT,
        null_state | {"icao24": "7301e5", "callsign": EDGE_CASE_REPORT["callsign"]},
        null_state,
        null_state | {"icao24": "004217", "last_contact": 5},
    ]


def test_failed_and_malformed_responses_are_skipped(spark):
    valid_body = '{"states": [["a"], ["b"]]}'
    invalid_bodies = [
        None,
        "",
        "<html>",
        valid_body[:-8],
        valid_body + "}",
        "{}",
        '{"states": null}',
        '{"states": [["a"], null]}',
    ]
    responses = [
        response(response_id, 0, body)
        for response_id, body in enumerate([*invalid_bodies, '{"states": [["a"], 7]}'])
    ]
    responses += [
        response(20, 0, valid_body, status=400),
        response(21, 0, valid_body, status=None),
        response(22, 0, valid_body, 399),
    ]
    decoded_df = decode_snapshots(make_dataframe(spark, "poll_responses", responses))
    assert collect_sorted_rows(decoded_df, "response_id", "icao24") == [
        (22, "a"),
        (22, "b"),
    ]


def test_validation_reports_first_applicable_rejection_reason(spark):
    valid_report = report("a00001", 0)
    cases = [
        (
            valid_report | {"unknown": {"spi": "maybe"}, "geo_altitude": 10001},
            None,
            None,
        ),
        (
            {
                name: valid_report[name]
                for name in ("spi", "on_ground", "last_contact", "icao24")
            },
            None,
            None,
        ),
        (None, "malformed", None),
        (json.dumps([valid_report]), "malformed", None),
        (
            json.dumps(valid_report).encode().replace(b"a00001", b"a\xff"),
            "malformed",
            None,
        ),
        (
            valid_report | {"icao24": None, "spi": "maybe", "velocity": "fast"},
            "bad_type",
            "velocity",
        ),
        (
            json.dumps(valid_report | {"latitude": 7.5}).replace("7.5", "-1e999"),
            "bad_type",
            "latitude",
        ),
        (valid_report | {"_seal": "x", "_fault": [1]}, None, None),
        (valid_report | {"icao24": ["x", "y"]}, "bad_type", "icao24"),
        (valid_report | {"icao24": {}}, "bad_type", "icao24"),
        (valid_report | {"callsign": {"a": 1}}, "bad_type", "callsign"),
        (valid_report | {"squawk": True}, "bad_type", "squawk"),
        (valid_report | {"on_ground": "true"}, "bad_type", "on_ground"),
        (valid_report | {"sensors": "[1,2]"}, "bad_type", "sensors"),
        (valid_report | {"sensors": [1, "two"]}, "bad_type", "sensors"),
        (
            valid_report | {"spi": None, "last_contact": None},
            "missing_required",
            "last_contact",
        ),
        (
            {name.upper(): value for name, value in valid_report.items()},
            "missing_required",
            "icao24",
        ),
    ]
    validated_df = validate_messages(
        make_dataframe(
            spark,
            "topic_messages",
            [make_message(offset, case[0]) for offset, case in enumerate(cases)],
        )
    )
    assert collect_sorted_rows(validated_df, "msg_offset", "reason", "field_name") == [
        (offset, *case[1:]) for offset, case in enumerate(cases)
    ]


def test_bounding_box_filter_is_inclusive(spark):
    points = [
        (-125.0, 24.5),
        (-66.9, 49.0),
        (-125.0001, 30.0),
        (-100.0, 49.0001),
        (None, 30.0),
        (-100.0, None),
    ]
    filtered_df = filter_by_box(
        make_report_log(
            spark, [report("a", second, *point) for second, point in enumerate(points)]
        )
    )
    assert collect_sorted_rows(filtered_df, "longitude", "latitude") == points[:2]


def test_republished_messages_round_trip_and_preserve_per_aircraft_order(
    spark, tmp_path
):
    other_reports = [
        report(["a", "A", "", " a", "ä"][i % 5], -i % 7) for i in range(200)
    ]
    report_log = with_ingest_seq([EDGE_CASE_REPORT, *other_reports, EDGE_CASE_REPORT])
    messages = (
        report_republish(spark, write_tables(tmp_path, state_reports=report_log[::-1]))
        .orderBy("ingest_seq")
        .collect()
    )

    assert [json.loads(message.msg_value) for message in messages] == [
        report_to_state(record) for record in report_log
    ]
    assert [message.msg_key for message in messages] == [
        f"ICAO_{record['icao24']}" for record in report_log
    ]
    messages_by_key = defaultdict(list)
    for message in sorted(messages, key=lambda message: message.msg_offset):
        messages_by_key[message.msg_key].append(message)
    for key_messages in messages_by_key.values():
        assert [message.key_seq for message in key_messages] == list(
            range(1, len(key_messages) + 1)
        )
        assert [message.ingest_seq for message in key_messages] == sorted(
            message.ingest_seq for message in key_messages
        )
        assert {message.msg_partition for message in key_messages} in ({0}, {1}, {2})


def test_published_messages_decode_to_response_state_vectors(spark, awkward_dir):
    vectors = sorted(
        get_reference_rows("snapshot_decode", awkward_dir),
        key=itemgetter("response_id", "vector_pos"),
    )
    messages = (
        snapshot_publish(spark, awkward_dir)
        .orderBy("response_id", "vector_pos")
        .collect()
    )

    assert [json.loads(message.msg_value) for message in messages] == [
        report_to_state(vector) for vector in vectors
    ]
    for message, vector in zip(messages, vectors):
        assert message.msg_key == (
            None if vector["icao24"] is None else f"ICAO_{vector['icao24']}"
        )
        assert all(
            message[name] == vector[name]
            for name in ("response_id", "vector_pos", "callsign", "longitude")
        )


def test_open_topic_resolves_kafka_and_folder_addresses():
    assert open_topic("/data/topic") == FolderTopic("/data/topic")
    topic = open_topic("kafka://one.invalid:9092,two.invalid:9092/reports")
    assert topic == KafkaTopic("one.invalid:9092,two.invalid:9092", "reports")
    assert (
        topic.reader_options(2000).items()
        >= {"startingOffsets": "earliest", "maxOffsetsPerTrigger": "2000"}.items()
    )


def test_kafka_records_round_trip_in_offset_order(spark):
    sent_at = datetime(2025, 3, 9, 2, 30, tzinfo=UTC)
    records = [(b"key", bytes([offset]), 2, offset, sent_at) for offset in (5, 3, 4)]
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    messages_df = from_kafka_records(spark.createDataFrame(records, schema))

    assert messages_df.dtypes == spark.createDataFrame([], MESSAGES).dtypes
    assert messages_df.first().msg_time == sent_at.replace(tzinfo=None)
    assert to_kafka_records(messages_df).collect() == [
        (b"key", bytes([offset]), 2) for offset in (3, 4, 5)
    ]


def test_replay_offset_ranges_are_ordered_and_bounded_in_size(spark):
    ranges = [
        collect_sorted_rows(range_df)
        for range_df in split_into_offset_ranges(
            spark.range(1000).selectExpr("id * id AS msg_offset"), 300
        )
    ]
    assert (
        sum(ranges, []) == [(i**2,) for i in range(1000)]
        and max(map(len, ranges)) <= 300
    )
