"""End-to-end query tests on small synthetic inputs with hand-computed expected rows."""

import json
import math

import pyarrow.parquet as pq
import pytest

from skytally.cli.main import main
from skytally.plans.state import diff_transition_logs
from skytally.registry import get_queries
from skytally.streaming.consumer import TransitionConsumer
from tests.building import (
    MIDNIGHT_EPOCH,
    SHAPES,
    make_download,
    features,
    make_dataframe,
    with_ingest_seq,
    make_message,
    epoch_to_datetime,
    report,
    response,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.one_hour import ONE_HOUR_REPORTS

QUERIES = get_queries()
KM_PER_DEGREE = 6371 * math.pi / 180
IN_ZAB = (1.0, 1.0)
IN_ZBW = (15.0, 5.0)
IN_ZDC = (5.0, 15.0)


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(name, reports=(), **tables):
        tables = {
            "state_reports": with_ingest_seq(reports),
            "airspace_features": features(),
        } | tables
        return QUERIES[name](spark, write_tables(tmp_path, **tables))

    return run_query


def make_flight_reports(icao24, positions, start=0, step=600, **fields):
    return [
        report(icao24, start + step * i, *map(float, position), **fields)
        for i, position in enumerate(positions)
    ]


def test_handover_gates(ask):
    eastbound_flights = [
        make_flight_reports(icao24, [(9.5, y), (10.5, y)])
        for icao24, y in [("a", 1.1), ("b", 1.3), ("c", 7)]
    ]
    assert_same_rows(
        ask("handover_gates", sum(eastbound_flights, [])).collect(),
        [
            ("ZAB", "ZBW", 20, 2, 10.0, 1.2, 2, 2, 2 / 3),
            ("ZAB", "ZBW", 20, 14, 10.0, 7.0, 1, 1, 1 / 3),
        ],
    )


def test_region_detours(ask):
    backtracking_reports = make_flight_reports(
        "a", [(31, y) for y in (-0.5, 0.5, 1.5, 1.0, 1.5, 2.5)]
    )
    actual = collect_sorted_rows(
        ask("region_detours", backtracking_reports),
        "ident",
        "transits",
        "flown_km",
        "direct_km",
        "detour_ratio",
    )
    assert_same_rows(actual, [("ZDC", 1, 2 * KM_PER_DEGREE, KM_PER_DEGREE, 2.0)])


def test_airfield_flows_keep_long_trip_and_ignore_isolated_ground_report(ask):
    def make_trip(icao24, destination, duration_seconds, num_arrival_reports):
        low_altitude = {"baro_altitude": 300.0}
        return [
            *make_flight_reports(
                icao24, [IN_ZAB] * 5, start=-240, step=60, on_ground=True
            ),
            report(icao24, 60, *IN_ZAB, **low_altitude),
            report(icao24, duration_seconds, *destination, **low_altitude),
            *make_flight_reports(
                icao24,
                [destination] * num_arrival_reports,
                start=duration_seconds + 60,
                step=60,
                on_ground=True,
            ),
        ]

    result = ask(
        "airfield_flows",
        make_trip("long", IN_ZBW, 15 * 3600, 5) + make_trip("stray", IN_ZDC, 3600, 1),
    )
    assert collect_sorted_rows(result) == [
        (64, 64, 960, 320, "ZAB", "ZBW", 1, 1, 15 * 3600.0)
    ]


def test_peak_occupancy(ask):
    visits = [
        make_flight_reports(icao24, [IN_ZAB] * 2, start, step=200)
        for icao24, start in [("a", -100), ("b", 100), ("c", 301)]
    ]
    result = ask("peak_occupancy", sum(visits, []))
    assert collect_sorted_rows(
        result,
        "string(traffic_day)",
        "peak_aircraft",
        f"peak_time - {MIDNIGHT_EPOCH}",
        "visits",
    ) == [
        ("2025-03-08", 1, -100, 1),
        ("2025-03-09", 2, 100, 3),
    ]


def test_feed_outages_and_outage_adjusted_rates(ask):
    observations = [(0, IN_ZAB), (135, IN_ZBW), (1935, IN_ZAB), (1965, IN_ZDC)]
    polls = [
        response(second, second, [report("a", second, *position)])
        for second, position in observations
    ]
    polls += [response(500, 500, None, status=503), response(600, 600, [])]
    assert collect_sorted_rows(ask("feed_outages", poll_responses=polls)) == [
        (MIDNIGHT_EPOCH + 135, MIDNIGHT_EPOCH + 1935, 1800, 2)
    ]
    result = ask("outage_adjusted_rates", poll_responses=polls)
    assert collect_sorted_rows(
        result,
        "ident",
        "total_entrances",
        "total_exits",
        "outage_hours",
        "events_per_hour",
    ) == [
        ("ZAB", 0, 2, 0.5, 32.0),
        ("ZBW", 1, 0, 0.5, 16.0),
        ("ZDC", 1, 0, 0.5, 16.0),
    ]


def test_incremental_transitions_and_idempotent_replay(spark, ask, airspace, tmp_path):
    stored_states = make_flight_reports("a", [IN_ZAB, IN_ZBW]) + make_flight_reports(
        "b", [IN_ZAB, IN_ZDC]
    )
    messages = [make_message(0, report("a", 300, *IN_ZBW))]
    result = ask(
        "incremental_transitions", stored_states=stored_states, topic_messages=messages
    )
    expected = [("a", 300, "added"), ("a", 600, "removed"), ("b", 600, "kept")]
    assert (
        collect_sorted_rows(
            result, "icao24", f"last_contact - {MIDNIGHT_EPOCH}", "outcome"
        )
        == expected
    )

    consumer = TransitionConsumer(spark, f"{tmp_path}/job", airspace)
    consumer.restore(make_dataframe(spark, "stored_states", stored_states))
    consumer.consume(make_dataframe(spark, "topic_messages", messages))
    before_replay = consumer.result()
    consumer.consume(make_dataframe(spark, "topic_messages", messages))
    assert (
        collect_sorted_rows(
            diff_transition_logs(before_replay, consumer.result()), "outcome"
        )
        == [("kept",)] * 2
    )


def test_edition_traffic_uses_validity_periods_and_preserves_properties(ask, tmp_path):
    updated_geojson = json.loads(make_download(0, features(SHAPES))["body"])
    updated_geojson["features"][0]["properties"] |= {
        "b": "2",
        "B": "x;y",
        "FLOOR": 180,
        "EMPTY": None,
    }
    editions = [
        make_download(150, features()),
        make_download(3300, json.dumps(updated_geojson)),
        make_download(3400, None),
    ]
    editions.append(
        make_download(7, features({"ZAB": None}))
        | {"fetched_at": epoch_to_datetime(MIDNIGHT_EPOCH + 3300)}
    )
    result = ask("edition_traffic", ONE_HOUR_REPORTS, boundary_files=editions)
    assert_same_rows(
        collect_sorted_rows(
            result,
            "file_id",
            "ident",
            "further_properties",
            "total_events",
            "events_per_hour",
        ),
        [
            (150, "ZAB", "", 2, 2 * 3600 / 3300),
            (150, "ZBW", "", 1, 3600 / 3300),
            (150, "ZDC", "", 1, 3600 / 3300),
            (3300, "ZAB", "B=x;y;b=2", 1, 12.0),
            (3300, "ZBW", "", 2, 24.0),
        ],
    )

    input_args = [
        "--reports",
        f"{tmp_path}/state_reports.parquet",
        "--downloads",
        f"{tmp_path}/boundary_files.parquet",
    ]
    assert main(["editions", *input_args, "--out", f"{tmp_path}/out"]) == 0
    written_rows = pq.read_table(tmp_path / "out/region_metrics").to_pylist()
    assert [
        dict(row["properties"]).get("FLOOR")
        for row in written_rows
        if row["further_properties"]
    ] == ["180"]
