"""Builders for small test inputs. All aircraft, callsigns and boundaries are synthetic."""

import json
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skytally.regions.airspace import Airspace
from skytally.schemas import STATE_COLUMNS
from skytally.sources.tables import TABLE_SCHEMAS, table_path

# 2025-03-09 00:00 UTC, the day daylight saving time starts in the test session's time zone.
MIDNIGHT_EPOCH = 1741478400


def epoch_to_datetime(epoch):
    return datetime(1970, 1, 1) + timedelta(seconds=epoch)


def box(west, south, east, north):
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def geometry(*polygons):
    if len(polygons) == 1:
        return {"type": "Polygon", "coordinates": polygons[0]}
    return {"type": "MultiPolygon", "coordinates": list(polygons)}


# A square with a hole, its eastern neighbour, a two-part multipolygon and a triangle.
SHAPES = {
    "ZAB": geometry([box(0, 0, 10, 10), box(4, 4, 6, 6)]),
    "ZBW": geometry([box(10, 0, 20, 10)[::-1]]),
    "ZDC": geometry([box(0, 10, 10, 20)], [box(30, 0, 32, 2)]),
    "ZFW": geometry([[[40, 0], [50, 0], [40, 10], [40, 0]]]),
}


def feature(feature_id, ident, shape, **overrides):
    geometry_json = None if shape is None else json.dumps(shape)
    names = {"ident": ident, "region_name": f"{ident} centre"}
    return {
        "objectid": feature_id,
        "feature_pos": feature_id,
        **names,
        "geometry_json": geometry_json,
    } | overrides


def features(shapes=SHAPES):
    return [
        feature(feature_id, ident, shape)
        for feature_id, (ident, shape) in enumerate(shapes.items())
    ]


def report(icao24, second, longitude=None, latitude=None, **overrides):
    """Build an airborne report with fix and contact times `second` seconds after `MIDNIGHT_EPOCH`."""
    times = {
        "time_position": MIDNIGHT_EPOCH + second,
        "last_contact": MIDNIGHT_EPOCH + second,
    }
    coords = {"longitude": longitude, "latitude": latitude}
    return (
        dict.fromkeys(STATE_COLUMNS)
        | {"icao24": icao24, "on_ground": False, "spi": False}
        | times
        | coords
        | overrides
    )


def with_ingest_seq(reports, first=0):
    return [{"ingest_seq": seq} | row for seq, row in enumerate(reports, first)]


def report_to_state(row):
    """Select the 17 state columns of a report."""
    return {name: row[name] for name in STATE_COLUMNS}


def make_message(offset, value, partition=0):
    if isinstance(value, dict):
        value = json.dumps(value)
    encoded = value.encode() if isinstance(value, str) else value
    metadata = {
        "msg_offset": offset,
        "msg_partition": partition,
        "msg_time": epoch_to_datetime(MIDNIGHT_EPOCH + offset),
    }
    return metadata | {"msg_key": b"ICAO_test", "msg_value": encoded}


def response(response_id, second, body, status=200):
    """Build a feed response. A list of reports is serialized to a JSON body with one state vector per report."""
    if isinstance(body, list):
        body = json.dumps(
            {"states": [[row[name] for name in STATE_COLUMNS] for row in body]}
        )
    return {
        "response_id": response_id,
        "polled_at": epoch_to_datetime(MIDNIGHT_EPOCH + second),
        "http_status": status,
        "body": body,
    }


def make_download(file_id, body):
    """Build a boundary download. A list of features is serialized to a multiline GeoJSON FeatureCollection."""
    if isinstance(body, list):
        geojson_features = [
            {
                "type": "Feature",
                "properties": {
                    "OBJECTID": row["objectid"],
                    "IDENT": row["ident"],
                    "NAME": row["region_name"],
                },
                "geometry": json.loads(row["geometry_json"] or "null"),
            }
            for row in body
        ]
        body = json.dumps(
            {"type": "FeatureCollection", "features": geojson_features}, indent=1
        )
    return {
        "file_id": file_id,
        "fetched_at": epoch_to_datetime(MIDNIGHT_EPOCH + file_id),
        "body": body,
    }


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    )


def make_dataframe(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def make_report_log(spark, reports, first=0):
    return make_dataframe(spark, "state_reports", with_ingest_seq(reports, first))


def make_airspace(spark, shapes=SHAPES):
    return Airspace.of_centres(
        make_dataframe(spark, "airspace_features", features(shapes))
    )


def write_tables(folder, **tables):
    """Write all source tables to `folder` as Parquet. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            table_path(folder, table_name),
        )
    return str(folder)
