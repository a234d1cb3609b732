"""Tests for transitions and rates against hand-computed results, and estimates and samples against exact values."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, get, lit

from skytally.regions.catalog import OUTSIDE_LABEL
from skytally.traffic import queries, summaries
from skytally.traffic.density import (
    cruising_density,
    latest_airborne,
    sample_per_region,
)
from skytally.traffic.rates import Flows
from skytally.traffic.transitions import find_transitions
from tests.building import MIDNIGHT_EPOCH, epoch_to_datetime, report, make_report_log
from tests.comparing import assert_same_rows, get_reference_rows, collect_sorted_rows
from tests.one_hour import ONE_HOUR_REPORTS


@pytest.fixture(scope="module")
def positions(spark, airspace):
    return airspace.enrich(make_report_log(spark, ONE_HOUR_REPORTS))


def test_transitions_use_timestamp_of_first_report_in_new_region(positions):
    assert collect_sorted_rows(
        find_transitions(positions), "datetime", "callsign", "ident_prev", "ident_new"
    ) == [
        (epoch_to_datetime(MIDNIGHT_EPOCH + 200), "TST2", "ZDC", "ZAB"),
        (epoch_to_datetime(MIDNIGHT_EPOCH + 3240), "TST2", "ZAB", "ZBW"),
        (epoch_to_datetime(MIDNIGHT_EPOCH + 3300), "TST1", "ZAB", "ZBW"),
        (epoch_to_datetime(MIDNIGHT_EPOCH + 3400), None, OUTSIDE_LABEL, "ZBW"),
        (epoch_to_datetime(MIDNIGHT_EPOCH + 3540), "TST1", "ZBW", "ZAB"),
    ]


def test_transitions_ignore_whitespace_around_labels(spark):
    padded_ident = get(
        lit(["ZAB", "ZAB\t", "　ZAB \n", "zab"]), col("ingest_seq").cast("int")
    )
    labelled_df = make_report_log(
        spark, [report("a", second) for second in range(4)]
    ).withColumn("ident", padded_ident)
    assert collect_sorted_rows(
        find_transitions(labelled_df), "ident_prev", "ident_new"
    ) == [("ZAB", "zab")]


def test_rates_include_exit_only_regions_by_default(positions, airspace):
    flows = Flows.of_positions(positions)
    assert collect_sorted_rows(
        flows.rates(), "ident", "entrances_per_hour", "exits_per_hour", "total_events"
    ) == [
        (OUTSIDE_LABEL, 0, 1, 1),
        ("ZAB", 2, 2, 4),
        ("ZBW", 3, 1, 4),
        ("ZDC", 0, 1, 1),
    ]
    assert collect_sorted_rows(flows.region_metrics(airspace.regions), "ident") == [
        ("ZAB",),
        ("ZBW",),
        ("ZDC",),
    ]
    assert collect_sorted_rows(
        flows.region_metrics(airspace.regions, keep_exit_only=False), "ident"
    ) == [("ZAB",), ("ZBW",)]


def test_rates_are_null_when_all_position_timestamps_are_null(spark, airspace):
    untimed_reports = [
        report("a", 0, 1.0, 1.0, time_position=None),
        report("a", 9, 15.0, 5.0, time_position=None),
    ]
    rates_df = Flows.of_positions(
        airspace.enrich(make_report_log(spark, untimed_reports))
    ).rates()
    assert collect_sorted_rows(
        rates_df, "ident", "total_events", "events_per_hour"
    ) == [("ZAB", 1, None), ("ZBW", 1, None)]


@pytest.mark.parametrize(("untimed_first", "contact"), [(False, 3400), (True, 3500)])
def test_returns_latest_airborne_report_per_callsign(positions, untimed_first, contact):
    latest = collect_sorted_rows(
        latest_airborne(positions, untimed_first),
        "callsign",
        f"last_contact - {MIDNIGHT_EPOCH}",
    )
    assert latest == [(None, contact), ("TST1", 3540), ("TST2", 3240)]


def test_cruising_density_counts_only_reports_strictly_above_threshold(positions):
    (hex_cell,) = cruising_density(positions).collect()
    assert (
        hex_cell.reports,
        hex_cell.centre_lon,
        hex_cell.centre_lat,
    ) == pytest.approx((1, 2, 2), abs=0.01)


def test_sample_is_uniform_and_independent_of_row_order(spark, airspace):
    rng = random.Random(8)
    busy_region_reports = [
        report(f"a{second % 3}", second, 10.5 + second / 1000, 5.0)
        for second in range(6000)
    ]
    reports = [*busy_region_reports, *ONE_HOUR_REPORTS]
    sample, shuffled_input_sample = (
        collect_sorted_rows(
            sample_per_region(
                airspace.enrich(
                    make_report_log(spark, rows).repartition(num_partitions)
                )
            )
        )
        for rows, num_partitions in [
            (reports, 1),
            (rng.sample(reports, len(reports)), 7),
        ]
    )
    assert sample == shuffled_input_sample

    seconds = sorted(
        contact - MIDNIGHT_EPOCH
        for ident, _, contact, *_ in set(sample)
        if ident == "ZBW"
    )
    assert len(seconds) == 500
    assert (
        max(abs(rank / 500 - second / 6000) for rank, second in enumerate(seconds))
        < 0.08
    )
    assert {(row[0], row[-1]) for row in sample} == {
        ("ZAB", 3),
        ("ZBW", 6003),
        ("ZDC", 1),
    }


def test_sample_includes_all_rows_of_small_populations(spark, awkward_dir):
    rows_by_region = defaultdict(list)
    for record in get_reference_rows("spatial_enrich", awkward_dir):
        row = tuple(
            record[name]
            for name in ("ident", "icao24", "last_contact", "longitude", "latitude")
        )
        if not record["on_ground"] and None not in row:
            rows_by_region[record["ident"]].append(row)
    expected = [(*row, len(rows)) for rows in rows_by_region.values() for row in rows]
    assert_same_rows(queries.map_sample(spark, awkward_dir).collect(), expected)


def test_approx_distinct_aircraft_is_within_tolerance_at_every_grouping_level(
    spark, awkward_dir
):
    groups = defaultdict(list)
    for record in get_reference_rows("spatial_enrich", awkward_dir):
        for ident in (record["ident"], None):
            for day in (epoch_to_datetime(record["last_contact"]).date(), None):
                groups[ident, day].append(record["icao24"])
    actual = queries.approx_distinct_aircraft(spark, awkward_dir).collect()

    assert_same_rows(
        [row[:3] for row in actual],
        [(*group, len(aircraft_ids)) for group, aircraft_ids in groups.items()],
    )
    assert all(
        abs(row.aircraft_estimate - len(set(groups[row[:2]]))) <= 2 for row in actual
    )


def test_merged_sketches_deduplicate_aircraft_across_days(spark):
    positions = spark.range(300_000).selectExpr(
        "'ZAB' AS ident", "hex(id % 120000) AS icao24", "id AS last_contact"
    )
    totals_df = summaries.merge_sketches(
        summaries.build_aircraft_sketches(positions)
    ).filter("contact_day IS NULL")
    assert [row.aircraft_estimate for row in totals_df.collect()] == pytest.approx(
        [120_000] * 2, rel=0.03
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, awkward_dir):
    groups = defaultdict(list)
    for record in get_reference_rows("spatial_enrich", awkward_dir):
        for measure in ("geo_altitude", "velocity"):
            if not record["on_ground"] and record[measure] is not None:
                groups[record["ident"], measure].append(record[measure])
    for record in get_reference_rows("region_visits", awkward_dir):
        groups[record["ident"], "dwell_s"].append(record["dwell_s"])
    actual = queries.approx_region_quantiles(spark, awkward_dir).collect()

    assert_same_rows(
        [row[:3] for row in actual],
        [(*group, len(values)) for group, values in groups.items()],
    )
    for row in actual:
        values = sorted(groups[row[:2]])
        rank_tolerance = 0.01 * len(values) + 1
        for name, probability in summaries.QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - rank_tolerance
                <= probability * len(values)
                <= max_rank + rank_tolerance
            )
