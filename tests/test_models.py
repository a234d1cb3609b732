"""Tests that each model beats its baseline on held-out synthetic data, with no leakage into training."""

import json
import math
import random
from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest

from skytally.models import queries
from skytally.models.altitude import impute_altitude
from skytally.models.exit_examples import ExitExamples
from skytally.models.exits import predict_next_region, predict_time_to_exit
from skytally.models.forecast import forecast_events
from skytally.models.oddity import score_flights
from skytally.models.phases import FEATURE_COLUMNS, cluster_phases
from tests.building import (
    MIDNIGHT_EPOCH,
    SHAPES,
    epoch_to_datetime,
    report,
    make_report_log,
)
from tests.comparing import assert_same_rows, get_reference_rows, collect_sorted_rows

SECONDS_PER_DAY = 86400


def quality(model_dir):
    return json.loads((model_dir / "quality.json").read_text())


def generate_straight_flight(
    rng, icao24, start_second, start_position, heading, steps, speed=240.0
):
    """Yield reports five minutes apart, occasionally with a null heading or a null speed and altitude."""
    displacement = (
        speed
        * 300
        / 111_195
        * complex(math.sin(math.radians(heading)), math.cos(math.radians(heading)))
    )
    for step in range(steps):
        position = complex(*start_position) + step * displacement
        measurements = {
            "true_track": float(heading),
            "velocity": speed + rng.gauss(0, 3),
            "baro_altitude": 10500.0,
        }
        null_fields = rng.choice(
            [{}] * 20
            + [{"true_track": None}, {"velocity": None, "baro_altitude": None}]
        )
        yield report(
            icao24,
            start_second + 300 * step,
            position.real,
            position.imag,
            **measurements | null_fields,
        )


def generate_crossing_traffic(num_flights, duration_seconds):
    rng = random.Random(11)
    for i in range(num_flights):
        start_position = (rng.uniform(6, 14), rng.uniform(1, 14))
        start_second = i * duration_seconds // num_flights
        yield from generate_straight_flight(
            rng,
            f"a{i}",
            start_second,
            start_position,
            rng.randrange(0, 360, 45),
            steps=20,
        )


@pytest.fixture(scope="module")
def examples(spark, airspace):
    return ExitExamples.of(
        make_report_log(spark, generate_crossing_traffic(600, 6 * SECONDS_PER_DAY)),
        airspace,
    )


def test_next_region_beats_most_frequent_exit_baseline(examples, tmp_path):
    rows = predict_next_region(examples, str(tmp_path)).collect()
    accuracy = fmean(row.predicted_next == row.actual_next for row in rows)
    assert all(row.predicted_next not in (None, row.ident) for row in rows)
    assert accuracy == pytest.approx(quality(tmp_path)["accuracy"])
    assert accuracy > quality(tmp_path)["baseline_accuracy"] + 0.2
    assert (tmp_path / "model").is_dir()


def test_time_to_exit_beats_median_baseline(examples, tmp_path):
    rows = predict_time_to_exit(examples, str(tmp_path)).collect()
    assert all(0 <= row.predicted_s < math.inf for row in rows)
    assert (
        fmean(abs(row.predicted_s - row.actual_s) for row in rows)
        < 0.5 * quality(tmp_path)["baseline_mean_error_s"]
    )


def test_exit_model_training_data_precedes_held_out_data(examples):
    (max_training_time,) = examples.training.selectExpr("max(time_position)").first()
    assert (
        max_training_time
        < examples.held_out.selectExpr("min(time_position)").first()[0]
    )


def test_exit_models_fall_back_to_dead_reckoning_without_history(
    spark, airspace, tmp_path
):
    recent_examples = ExitExamples.of(
        make_report_log(spark, generate_crossing_traffic(20, SECONDS_PER_DAY)), airspace
    )
    region_predictions = predict_next_region(
        recent_examples, f"{tmp_path}/regions"
    ).collect()
    time_predictions = predict_time_to_exit(
        recent_examples, f"{tmp_path}/times"
    ).collect()
    assert (
        fmean(row.predicted_next == row.actual_next for row in region_predictions) > 0.7
    )
    assert len(time_predictions) == len(region_predictions) and all(
        row.predicted_s > 0 for row in time_predictions
    )


@pytest.mark.parametrize(
    ("query", "answer"),
    [
        (queries.next_region_model, "actual_next"),
        (queries.time_to_exit_model, "actual_s"),
    ],
)
def test_exit_models_predict_for_every_held_out_point(
    spark, awkward_dir, query, answer
):
    rows = query(spark, awkward_dir).collect()
    expected = get_reference_rows("held_out_exits", awkward_dir)
    columns = ("icao24", "time_position", "ident", answer)
    assert_same_rows(
        [row[:4] for row in rows], [[row[name] for name in columns] for row in expected]
    )
    assert rows and all(row[4] not in (None, row.ident) for row in rows)


def test_altitude_is_imputed_without_target_leakage(spark, tmp_path):
    rng, reports = random.Random(12), []
    for i in range(1200):
        baro_altitude = rng.uniform(0, 12000)
        latitude = rng.uniform(25, 49)
        geo_altitude = (
            None
            if i % 20 == 0
            else baro_altitude * (1.12 - latitude / 500) + rng.gauss(0, 10)
        )
        reports.append(
            report(
                "a",
                300 * i,
                None,
                latitude,
                baro_altitude=baro_altitude,
                geo_altitude=geo_altitude,
            )
        )
    cutoff = reports[-1]["last_contact"] - 2 * SECONDS_PER_DAY
    ineligible_reports = [
        report("b", 0, 1.0, 1.0),
        report("c", 0, baro_altitude=9.0),
        reports[-1] | {"on_ground": True},
    ]
    perturbed_reports = [
        record | {"geo_altitude": 0.0} if record["last_contact"] >= cutoff else record
        for record in reports
    ]

    imputed_rows = collect_sorted_rows(
        impute_altitude(
            make_report_log(spark, reports + ineligible_reports), str(tmp_path)
        )
    )
    perturbed_rows = collect_sorted_rows(
        impute_altitude(make_report_log(spark, perturbed_reports), f"{tmp_path}/misled")
    )
    expected_times = [
        record["last_contact"]
        for record in reports
        if record["last_contact"] >= cutoff or record["geo_altitude"] is None
    ]
    assert [row[1] for row in imputed_rows] == expected_times
    assert [row[3] for row in imputed_rows] == pytest.approx(
        [row[3] for row in perturbed_rows]
    )
    assert (
        fmean(abs(row[3] - row[2]) for row in imputed_rows if row[2] is not None) < 10
    )
    assert quality(tmp_path)["baseline_mean_error_m"] > 200


def create_hourly_series_df(spark, hours, last_day_factor=1):
    rng, rows = np.random.default_rng(13), []
    for ident, base_rate in [*zip(SHAPES, (4, 9, 15, 30)), ("ZSE", 0)]:
        for hour in range(hours):
            event_count = int(
                rng.poisson(base_rate * (1.2 + math.sin(hour * math.pi / 12)))
            )
            factor = last_day_factor if hour >= hours - 24 else 1
            rows.append(
                (
                    ident,
                    epoch_to_datetime(MIDNIGHT_EPOCH + 3600 * (hour - 50)),
                    event_count * factor,
                    0,
                )
            )
    return spark.createDataFrame(
        rows, "ident string, hour_start timestamp_ntz, entrances bigint, exits bigint"
    )


def test_forecast_beats_previous_day_baseline_without_target_leakage(spark, tmp_path):
    forecast = collect_sorted_rows(
        forecast_events(create_hourly_series_df(spark, 200), str(tmp_path))
    )
    perturbed_forecast = collect_sorted_rows(
        forecast_events(
            create_hourly_series_df(spark, 200, last_day_factor=9), f"{tmp_path}/misled"
        )
    )
    assert len(forecast) == 5 * 24 and all(row[4] >= 0 for row in forecast)
    assert [row[4] for row in forecast] == pytest.approx(
        [row[4] for row in perturbed_forecast]
    )
    assert fmean(abs(row[4] - row[2]) for row in forecast) < 0.85 * fmean(
        abs(row[3] - row[2]) for row in forecast
    )


@pytest.mark.parametrize(("hours", "rows"), [(71, 0), (72, 120)])
def test_forecast_requires_three_days_of_data(spark, tmp_path, hours, rows):
    assert (
        forecast_events(create_hourly_series_df(spark, hours), str(tmp_path)).count()
        == rows
    )


def test_phases_are_clustered_and_numbered_by_altitude_regardless_of_row_order(
    spark, tmp_path
):
    rng = random.Random(14)
    centroids = [
        (80, 0, 500),
        (150, 10, 4000),
        (160, -8, 5000),
        (120, 0, 8000),
        (240, 0, 11000),
    ]
    reports = [
        report(
            str(phase),
            second,
            **dict(zip(FEATURE_COLUMNS, map(rng.gauss, centroid, (5, 0.4, 200)))),
        )
        for phase, centroid in enumerate(centroids)
        for second in range(40 + 200 * (phase == 4))
    ]
    ineligible_reports = [
        reports[0] | {"icao24": "9", "on_ground": True},
        reports[0] | {"icao24": "9", "velocity": None},
    ]
    for name, rows in [
        ("given", reports + ineligible_reports),
        ("shuffled", rng.sample(reports, len(reports))),
    ]:
        clustered_rows = cluster_phases(
            make_report_log(spark, rows), f"{tmp_path}/{name}"
        ).collect()
        assert len(clustered_rows) == len(reports) and all(
            row.phase == int(row.icao24) for row in clustered_rows
        )
    assert (tmp_path / "given/phases.json").read_text() == (
        tmp_path / "shuffled/phases.json"
    ).read_text()


def test_phase_count_is_limited_by_distinct_feature_vectors(spark, tmp_path):
    reports = [
        report(
            "a", i, velocity=0.1, vertical_rate=0.0, geo_altitude=9000.0 - 50 * (i % 2)
        )
        for i in range(6)
    ]
    phases_df = cluster_phases(make_report_log(spark, reports), str(tmp_path))
    assert [
        phase for _, phase in collect_sorted_rows(phases_df, "last_contact", "phase")
    ] == [1, 0] * 3


def generate_scheduled_traffic(rng):
    routes = {
        "east": ((1, 8), 90, 30),
        "west": ((13, 8), 270, 20),
        "north": ((2, 1), 0, 10),
    }
    for route, ((x, y), heading, num_flights) in routes.items():
        for i in range(num_flights):
            yield from generate_straight_flight(
                rng, f"{route}-{i}", 999 * i, (x + rng.random(), y + 0.5), heading, 19
            )


def test_injected_anomalies_get_highest_scores(spark, airspace):
    rng = random.Random(16)
    anomalous_reports = [
        *generate_straight_flight(rng, "path", 0, (-40, -20), 45, steps=19),
        *generate_straight_flight(rng, "speed", 0, (2, 8.5), 90, steps=19, speed=90.0),
        *(
            report("sequence", 300 * i, x, y, true_track=0.0)
            for i, (x, y) in enumerate([(2.5, 5.5)] * 18 + [(41, 1)])
        ),
    ]
    scored_flights = score_flights(
        airspace.label(
            make_report_log(
                spark, [*generate_scheduled_traffic(rng), *anomalous_reports]
            )
        )
    ).collect()
    top_anomalies = sorted(scored_flights, key=lambda row: -row.score)[:3]
    assert len(scored_flights) == 63 and all(
        row.main_reason == row.icao24 for row in top_anomalies
    )


@pytest.mark.thorough
@pytest.mark.parametrize(
    ("query", "error", "share_of_baseline"),
    [
        (queries.time_to_exit_model, "mean_error_s", 0.9),
        (queries.traffic_forecast, "mean_error", 1),
        (queries.altitude_imputation, "mean_error_m", 0.5),
    ],
)
def test_model_errors_are_below_baseline_on_sample_tables(
    spark, sample_dir, tmp_path, query, error, share_of_baseline
):
    query(spark, sample_dir, str(tmp_path))
    assert (
        quality(tmp_path)[error]
        < share_of_baseline * quality(tmp_path)[f"baseline_{error}"]
    )


@pytest.mark.thorough
def test_next_region_beats_baseline_on_sample_tables(spark, sample_dir, tmp_path):
    queries.next_region_model(spark, sample_dir, str(tmp_path))
    assert quality(tmp_path)["accuracy"] > quality(tmp_path)["baseline_accuracy"]


@pytest.mark.thorough
def test_nearly_all_sample_reports_are_assigned_to_nearest_phase_centroid(
    spark, sample_dir
):
    reports_by_key = {
        (record["icao24"], record["last_contact"]): record
        for record in get_reference_rows("state_upsert", sample_dir)
    }
    points_by_phase = defaultdict(list)
    for row in queries.flight_phase_clusters(spark, sample_dir).collect():
        points_by_phase[row.phase].append(
            [reports_by_key[row[:2]][name] for name in FEATURE_COLUMNS]
        )
    feature_std = np.std(np.concatenate(list(points_by_phase.values())), axis=0)
    centroids = np.array(
        [
            np.mean(points_by_phase[phase], axis=0)
            for phase in range(len(points_by_phase))
        ]
    )

    def find_nearest_phase(point):
        return np.linalg.norm((centroids - point) / feature_std, axis=1).argmin()

    assert (
        fmean(
            find_nearest_phase(point) == phase
            for phase, points in points_by_phase.items()
            for point in points
        )
        >= 0.98
    )
    assert list(centroids[:, -1]) == sorted(centroids[:, -1])
