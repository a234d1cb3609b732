"""A small synthetic dataset with a high density of edge cases.

Coordinates are multiples of 1/8, so that many reports lie exactly on borders, vertices and grid cell edges, and
timestamps cluster around midnight and time slice boundaries. The malformed payloads are intentional.
"""

import json
import random

from tests.building import (
    MIDNIGHT_EPOCH,
    box,
    make_download,
    feature,
    geometry,
    with_ingest_seq,
    make_message,
    report,
    response,
    report_to_state,
    write_tables,
)

FEATURES = [
    feature(1, "ZAB", geometry([box(-100, 30, -98, 32), box(-99.5, 30.5, -99, 31)])),
    feature(2, "ZAU", geometry([box(-98, 30, -96, 32)[::-1]])),
    feature(
        3,
        "ZBW",
        geometry(
            [[[-100, 32], [-96, 32], [-98, 34], [-100, 32]]],
            [box(-99.5, 30.5, -99.25, 31)],
        ),
    ),
    feature(
        4,
        "ZDC",
        geometry([[[-97, 31], [-95, 30], [-95.5, 31], [-95, 33], [-97, 31]]]),
        region_name=None,
    ),
    feature(5, "ZAB", geometry([box(-101, 29, -94, 35)])),
    feature(6, "ZDV", None),
    feature(7, "ZNY", geometry([box(-101, 30, -100, 31)])),
    feature(114, "ZNY", geometry([box(-101, 30, -100, 33)])),
    feature(8, "zab", geometry([box(-99, 31, -97, 33)])),
    feature(9, None, geometry([box(-99.125, 29, -99, 35)])),
    feature(10, "ZSE", geometry([box(-130, 40, -129, 41)])),
]
NEW_EDITION = [feature(1, "ZAB", geometry([box(-100, 30, -97.5, 32)])), *FEATURES[1:]]
CALLSIGNS = [
    "TST1    ",
    "TST1",
    "tst1",
    "TST2    ",
    "TST3    ",
    "ÄIR4",
    "",
    "        ",
    None,
]
TIME_STEPS_SECONDS = [
    1,
    5,
    60,
    90,
    90,
    90,
    90,
    90,
    90,
    90,
    90,
    90,
    120,
    300,
    301,
    900,
    901,
]


def generate_edge_case_reports(rng):
    reports = []
    for index in range(24):
        icao24 = (
            ["7301e5", "7301E5", "004217", " 004217"][index]
            if index < 4
            else f"a{index:05x}"
        )
        for start in rng.sample(
            [-86400 * 3 - 900, -21600 * 9 - 700, -1000, 7200, 20800], 2
        ) + [85500]:
            reports += _generate_random_walk(
                rng, icao24, start, steps=200 if index == 0 else 16, until=86500
            )
    corrections = [
        row
        | rng.choice(
            [
                {},
                {"callsign": None},
                {"longitude": -97.5},
                {"time_position": None},
                {"on_ground": True},
            ]
        )
        for row in rng.sample(reports, 120)
    ]
    in_arrival_order = sorted(
        reports + corrections,
        key=lambda row: row["last_contact"] + rng.choice([0] * 6 + [200_000]),
    )
    return with_ingest_seq(in_arrival_order)


def write_edge_case_tables(data_dir, seed=1):
    rng = random.Random(seed)
    report_log = generate_edge_case_reports(rng)
    states = [report_to_state(row) for row in report_log]
    stored_states = {
        (state["icao24"], state["last_contact"]): state for state in states[:700]
    }

    payloads = [
        _make_malformed_payload(rng, state) if rng.random() < 0.1 else state
        for state in rng.sample(states, 700)
    ]
    messages = [
        make_message(index // 2 * 300, payload, index % 2)
        for index, payload in enumerate(payloads)
    ]
    messages += rng.sample(messages, 40)

    responses = []
    for index in range(40):
        valid = response(
            index,
            90 * index + rng.choice([0, 45, 46, -90.5]),
            states[30 * index : 30 * index + 35],
        )
        faults = [
            {"http_status": 503},
            {"http_status": None},
            {"body": valid["body"][:-9]},
            {"body": '{"states":[]}'},
        ]
        responses.append(
            valid
            | rng.choice(
                [{}] * 8 + faults + [{"body": None}, {"body": '{"states":[[],["ab"]]}'}]
            )
        )

    downloads = [
        make_download(1, FEATURES),
        make_download(2, NEW_EDITION),
        make_download(3, []),
        make_download(4, None),
    ]
    return write_tables(
        data_dir,
        state_reports=rng.sample(report_log, len(report_log))
        + with_ingest_seq(_generate_shuttle_reports(), first=len(report_log)),
        stored_states=list(stored_states.values()),
        topic_messages=rng.sample(messages, len(messages)),
        poll_responses=responses,
        airspace_features=FEATURES,
        boundary_files=[*downloads, make_download(5, downloads[0]["body"][:-3])],
    )


def _generate_shuttle_reports():
    """Generate round trips with enough ground time at both endpoints for them to be detected as airfields."""
    endpoints = [(-99.75, 30.25), (-96.25, 31.75)]
    return [
        report(
            "shuttle",
            40_000 + 600 * step,
            *endpoints[(step + 1) // 5 % 2],
            on_ground=step % 5 < 3,
            baro_altitude=90.0,
        )
        for step in range(18)
    ]


def _generate_random_walk(rng, icao24, second, steps, until):
    x = rng.randint(-810, -758)
    y = rng.randint(236, 274)
    callsign = rng.choice(CALLSIGNS + [f"X{icao24}"] * 9)
    squawk = "1200"
    on_ground = rng.random() < 0.3
    for _ in range(steps):
        second += rng.choice(TIME_STEPS_SECONDS)
        if second > until:
            return
        x = min(max(x + rng.randint(-2, 2), -812), -756)
        y = min(max(y + rng.randint(-2, 2), 234), 276)
        if rng.random() < 0.1:
            on_ground = not on_ground
            squawk = rng.choice(["7700", "7500", "0421"])
        base_fields = {
            "callsign": callsign,
            "squawk": squawk,
            "on_ground": on_ground,
            "baro_altitude": rng.choice([2700.0, 2999.0, 3000.0]),
            "geo_altitude": rng.choice([-20.0, 3000.0, 10000.0, 10000.5, 11000.0]),
            "velocity": rng.uniform(50, 250),
            "true_track": rng.choice([0.0, 90.0, 222.5]),
            "vertical_rate": rng.choice([-8.0, 0.0, 9.0]),
            "sensors": rng.choice([None, [], [1], [1, 1], [1, 2], [3, None]]),
            "position_source": rng.choice([0, 1, None]),
        }
        null_overrides = [
            {name: None}
            for name in (
                "time_position",
                "latitude",
                "geo_altitude",
                "baro_altitude",
                "true_track",
            )
        ]
        faults = [
            {"squawk": None},
            {"callsign": rng.choice(CALLSIGNS[:3] + [None] * 9)},
            {"longitude": 0.0, "latitude": 0.0},
            {"time_position": MIDNIGHT_EPOCH + second - 90},
        ]
        yield report(icao24, second, x / 8, y / 8, **base_fields) | rng.choice(
            [{}] * 30 + null_overrides + faults
        )


def _make_malformed_payload(rng, state):
    text = json.dumps(state)
    invalid_states = [
        state | {"velocity": "fast"},
        state | {"on_ground": "maybe", "spi": None},
        state | {"icao24": None},
    ]
    return rng.choice(
        [
            None,
            "",
            text[:-1],
            f"[{text}]",
            f"{text} x",
            "null",
            b"\xff" + text.encode(),
            *invalid_states,
        ]
    )
