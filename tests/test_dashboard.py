"""Tests for the recent-activity view against hand-computed results."""

import pytest

from skytally.dashboard.recent import RecentActivity
from skytally.operators.reuse import materialize
from skytally.traffic.transitions import find_transitions
from tests.building import MIDNIGHT_EPOCH, report, make_report_log
from tests.comparing import collect_sorted_rows
from tests.one_hour import ONE_HOUR_REPORTS

IN_ZAB, IN_ZBW = (1.0, 1.0), (15.0, 5.0)


@pytest.fixture(scope="module")
def view(spark, airspace):
    def build_view(reports, **options):
        positions_df = materialize(airspace.enrich(make_report_log(spark, reports)))
        return RecentActivity(
            positions_df, materialize(find_transitions(positions_df)), **options
        )

    return build_view


def test_recent_activity_for_selected_region(view, airspace):
    activity = view(ONE_HOUR_REPORTS, selected="ZAB")
    assert collect_sorted_rows(activity.entrance_board()) == [
        ("ZAB", 1, "TST1", "00:59:00", "ZBW")
    ]
    assert collect_sorted_rows(activity.exit_board()) == [
        ("ZAB", 1, "TST1", "00:55:00", "ZBW"),
        ("ZAB", 2, "TST2", "00:54:00", "ZBW"),
    ]
    assert collect_sorted_rows(
        activity.active_regions(airspace.regions), "ident", "is_selected"
    ) == [("ZAB", True), ("ZBW", False)]
    assert collect_sorted_rows(activity.aircraft(), "icao24", "status", "dx", "dy") == [
        ("5430e9", "Neither", None, None),
        ("a00001", "Entered", 0.1, 0),
        ("a00002", "Exited", 0, -0.1),
    ]
    assert collect_sorted_rows(activity.summary(activity.aircraft())) == [
        ("ZAB", MIDNIGHT_EPOCH + 3540, 3, 2, 1, 2, 1, 1, 1)
    ]


def test_shorter_window_excludes_exit_at_default_window_boundary(view):
    assert collect_sorted_rows(
        view(ONE_HOUR_REPORTS, selected="ZAB", window_seconds=299).exit_board(),
        "callsign",
    ) == [("TST1",)]


def test_boards_stay_in_order_across_midnight_and_null_callsigns_share_a_status(view):
    crossings = [report(icao24, -200, *IN_ZBW) for icao24 in "ab"] + [
        report("a", -10, *IN_ZAB),
        report("b", 10, *IN_ZAB),
    ]
    activity = view([*crossings, report("resident", 0, *IN_ZAB)], selected="ZAB")
    assert collect_sorted_rows(
        activity.entrance_board(), "board_rank", "entrance_time"
    ) == [(1, "00:00:10"), (2, "23:59:50")]
    assert collect_sorted_rows(activity.aircraft(), "status") == [("Entered",)] * 3


def test_regions_without_airborne_positions_have_null_anchor_time_and_empty_views(view):
    activity = view(
        [
            report("a", 0, *IN_ZAB, on_ground=True),
            report("a", 9, *IN_ZBW, on_ground=True),
        ]
    )
    summary_df = activity.summary(activity.aircraft())
    assert collect_sorted_rows(summary_df) == [
        (ident, None, 2, 1, 0, 0, 0, 0, 0) for ident in ("ZAB", "ZBW")
    ]
