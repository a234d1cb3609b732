"""Track simplification helpers and edge case tests for close encounters and emergency episodes."""

import math
import random
from collections import defaultdict

from skytally.ingest.reports import deduplicate_reports
from skytally.tracks import queries
from skytally.tracks.events import prefilter_emergency_reports, find_emergencies
from tests.building import (
    MIDNIGHT_EPOCH,
    with_ingest_seq,
    report,
    make_report_log,
    write_tables,
)
from tests.comparing import assert_matches_reference_sql, collect_sorted_rows


def distance_to_segment(point, start, end):
    fraction = (
        0 if start == end else min(max(((point - start) / (end - start)).real, 0), 1)
    )
    return abs(point - start - fraction * (end - start))


def group_lines_by_flight(points):
    lines = defaultdict(dict)
    for point in sorted(points, key=lambda point: point["time_position"]):
        lines[point["icao24"], point["start_time"]][point["time_position"]] = complex(
            point["longitude"], point["latitude"]
        )
    return lines


def test_close_encounters_in_dense_traffic_at_pole_and_across_antimeridian(
    spark, tmp_path
):
    rng = random.Random(7)
    position_generators = [
        lambda: (rng.uniform(-180, 180), rng.uniform(89.9, 90)),
        lambda: (rng.choice([-1, 1]) * rng.uniform(179.9, 180), rng.uniform(-0.1, 0.1)),
        lambda: (0.0, 0.0),
    ]
    reports = [
        report(
            f"a{i % 90}",
            rng.randint(-30, 30),
            *rng.choice(position_generators)(),
            baro_altitude=rng.randint(-4, 4) * 100.0,
        )
        for i in range(400)
    ]
    data_dir = write_tables(tmp_path, state_reports=with_ingest_seq(reports))
    assert (
        assert_matches_reference_sql(
            queries.close_encounters(spark, data_dir), "close_encounters", data_dir
        )
        > 1000
    )


def test_emergency_ends_on_squawk_change_or_gap_but_not_null_squawk(spark, airspace):
    squawks = [
        (0, "7700"),
        (400, None),
        (899, "7700"),
        (950, "1200"),
        (1000, "7700"),
        (1901, "7700"),
        (1950, "7600"),
    ]
    superseded_alert = [(9000, "7500"), (9000, "1200")]
    log_df = make_report_log(
        spark,
        [
            report("a", second, 1.0, 1.0, squawk=code)
            for second, code in squawks + superseded_alert
        ],
    )
    episodes_df = find_emergencies(
        deduplicate_reports(prefilter_emergency_reports(log_df)), airspace
    )
    assert collect_sorted_rows(
        episodes_df, f"first_contact - {MIDNIGHT_EPOCH}", "reports"
    ) == [(0, 2), (1000, 1), (1901, 1), (1950, 1)]
