"""Verify that sliced timelines match a full sort per entity. Small slices force frequent boundary crossings."""

import random
from collections import namedtuple
from dataclasses import replace
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from skytally.operators.timeline import Timeline
from tests.comparing import assert_same_rows

Event = namedtuple("Event", "who time tie state")

EVENTS_SCHEMA = "who string, time bigint, tie bigint, state string"
TIMELINE = Timeline(("who",), "time", ties=("tie",), slice_seconds=20)
DEDUPLICATED_TIMELINE = replace(TIMELINE, one_per_instant=True)


@pytest.fixture(scope="module")
def events():
    rng = random.Random(5)
    generated_events = [Event("lone", 7, 0, "x")]
    for entity, change_rate in [("steady", 0.01), ("restless", 0.5), ("", 0.1)]:
        time, state = -300, "x"
        for tiebreaker in range(300):
            time += rng.choice([0, 1, 2, 3, 3, 7, 7, 8, 20, 70])
            state = rng.choice("xyz") if rng.random() < change_rate else state
            generated_events.append(
                Event(entity, None if rng.random() < 0.05 else time, tiebreaker, state)
            )
    return rng.sample(generated_events, len(generated_events))


@pytest.fixture(scope="module")
def timed(events):
    return [event for event in events if event.time is not None]


def tracks(events, one_per_instant=False):
    sorted_events = sorted(
        events,
        key=lambda event: (event.who, event.time is not None, event.time, event.tie),
    )
    if one_per_instant:
        sorted_events = {
            (event.who, event.time): event for event in sorted_events
        }.values()
    return [
        list(track) for _, track in groupby(sorted_events, key=lambda event: event.who)
    ]


def add_neighbour_states(all_tracks, is_within_gap=lambda event, neighbour: True):
    return [
        (
            *event,
            *(
                (
                    neighbour.state
                    if neighbour and is_within_gap(event, neighbour)
                    else None
                )
                for neighbour in (prev_event, next_event)
            ),
        )
        for track in all_tracks
        for prev_event, event, next_event in zip(
            [None, *track], track, [*track[1:], None]
        )
    ]


def compute_reference_runs(events, max_gap):
    runs = []
    for track in tracks(events, one_per_instant=True):
        for prev_event, event in zip([None, *track], track):
            if (
                prev_event is None
                or prev_event.state != event.state
                or event.time - prev_event.time > max_gap
            ):
                runs.append([])
            runs[-1].append(event)
    return runs


def test_finds_neighbours_across_slice_boundaries_and_empty_slices(spark, events):
    result_df = TIMELINE.neighbours(
        spark.createDataFrame(events, EVENTS_SCHEMA), before=["state"], after=["state"]
    )
    assert_same_rows(result_df.collect(), add_neighbour_states(tracks(events)))


def test_steps_where_filters_on_neighbours_from_full_timeline(spark, events):
    is_change_or_last = (col("state") != col("previous_state")) | isnull("next_state")
    result_df = TIMELINE.steps_where(
        spark.createDataFrame(events, EVENTS_SCHEMA),
        is_change_or_last,
        before=["state"],
        after=["state"],
    )
    expected = [
        row
        for row in add_neighbour_states(tracks(events))
        if row[4] not in (None, row[3]) or row[5] is None
    ]
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("max_gap", [7, 45])
def test_near_neighbours_respects_max_gap(spark, timed, max_gap):
    result_df = DEDUPLICATED_TIMELINE.near_neighbours(
        spark.createDataFrame(timed, EVENTS_SCHEMA),
        max_gap,
        before=["state"],
        after=["state"],
    )
    expected = add_neighbour_states(
        tracks(timed, True),
        lambda event, neighbour: abs(event.time - neighbour.time) <= max_gap,
    )
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("max_gap", [7, 70])
def test_run_pieces_aggregate_to_complete_runs(spark, timed, max_gap):
    partial_runs_df = DEDUPLICATED_TIMELINE.run_pieces(
        spark.createDataFrame(timed, EVENTS_SCHEMA), "state", max_gap
    )
    result_df = (
        partial_runs_df.groupBy(*DEDUPLICATED_TIMELINE.run_key)
        .agg(F.max("last_time"), F.sum("row_count"))
        .drop("_lane")
    )
    expected = [
        (run[0].who, run[0].time, run[-1].time, len(run))
        for run in compute_reference_runs(timed, max_gap)
    ]
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("max_gap", [7, 70])
def test_assigns_run_start_to_every_row(spark, timed, max_gap):
    result_df = DEDUPLICATED_TIMELINE.with_run_start(
        spark.createDataFrame(timed, EVENTS_SCHEMA), "state", max_gap
    )
    expected = [
        (*event, run[0].time)
        for run in compute_reference_runs(timed, max_gap)
        for event in run
    ]
    assert_same_rows(result_df.select(*Event._fields, "run_start").collect(), expected)
