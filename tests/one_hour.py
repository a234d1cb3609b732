"""One hour of synthetic traffic over `SHAPES`, small enough to verify by hand.

Expected transitions are ZDC to ZAB at 200, ZAB to ZBW at 3240 and 3300, outside to ZBW at 3400 (the report with a
null `time_position` sorts first) and ZBW to ZAB at 3540. The padded span is exactly one hour, so rates equal counts.
"""

from tests.building import report

ONE_HOUR_REPORTS = [
    report("a00001", 0, 1.0, 1.0, callsign="TST1"),
    report("a00001", 3300, 15.0, 5.0, callsign="TST1"),
    report(
        "a00001", 3540, 2.0, 2.0, callsign="TST1", true_track=90.0, geo_altitude=11000.0
    ),
    report("a00002", 100, 5.0, 15.0, callsign="TST2"),
    report("a00002", 200, 2.0, 4.0, callsign="TST2"),
    report(
        "a00002",
        3240,
        12.0,
        5.0,
        callsign="TST2",
        true_track=180.0,
        geo_altitude=10000.0,
    ),
    report("5430e9", 3400, 16.0, 5.0),
    report("5430e9", 3500, time_position=None),
    report("a00004", 3450, 3.0, 3.0, callsign="TST4", on_ground=True),
]
