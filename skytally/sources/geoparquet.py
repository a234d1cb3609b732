"""Read and write GeoParquet for DataFrames with `geometry_type` and `polygons` columns.

Spark's built-in writer cannot set the `geo` footer metadata, so tasks write the files with Arrow.
"""

import json
import math

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    lit,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from skytally.errors import failing_as
from skytally.functions.polygons import POLYGONS_TYPE, flatten_vertices
from skytally.operators.reuse import materialize_with_metrics
from skytally.operators.tasks import register_pickle_by_value
from skytally.sources.filesystem import ensure_folder, glob_paths
from skytally.sources.tables import read_with_schema
from skytally.sources.task_files import published_file
from skytally.sources.wkb import decode_wkb, encode_wkb

register_pickle_by_value(__name__)

VERTICES_PER_FILE = 2_000_000

# PROJJSON for OGC:CRS84: longitude, then latitude, in degrees on WGS 84.
CRS84 = {
    "type": "GeographicCRS",
    "name": "WGS 84 (CRS84)",
    "datum": {
        "type": "GeodeticReferenceFrame",
        "name": "World Geodetic System 1984",
        "ellipsoid": {
            "name": "WGS 84",
            "semi_major_axis": 6378137,
            "inverse_flattening": 298.257223563,
        },
    },
    "coordinate_system": {
        "subtype": "ellipsoidal",
        "axis": [
            {
                "name": "Geodetic longitude",
                "abbreviation": "Lon",
                "direction": "east",
                "unit": "degree",
            },
            {
                "name": "Geodetic latitude",
                "abbreviation": "Lat",
                "direction": "north",
                "unit": "degree",
            },
        ],
    },
    "id": {"authority": "OGC", "code": "CRS84"},
}
GEO_METADATA = {
    "version": "1.1.0",
    "primary_column": "geometry",
    "columns": {
        "geometry": {
            "encoding": "WKB",
            "geometry_types": ["Polygon", "MultiPolygon"],
            "crs": CRS84,
        }
    },
}


def write_geoparquet(
    df: DataFrame, path: str, vertices_per_file: int = VERTICES_PER_FILE
) -> int:
    """Write numbered part files, overwriting existing ones, and return the row count.

    Leftover parts from a previous write are overwritten with zero-row files. Each part is renamed into place
    once it is complete, so task retries are safe.
    """
    spark = df.sparkSession
    df, metrics = materialize_with_metrics(
        df, vertices=zeroifnull(F.sum(array_size(flatten_vertices("polygons"))))
    )
    attribute_schema = to_arrow_schema(df.drop("geometry_type", "polygons").schema)

    with failing_as(f"write {path}"):
        folder = ensure_folder(spark, path)
        num_existing_parts = len(glob_paths(spark, f"{folder}/part-?????.parquet"))
        num_parts = max(
            math.ceil(metrics["vertices"] / vertices_per_file), num_existing_parts, 1
        )

        def write_part(part_id_table: pa.Table, data_table: pa.Table) -> pa.Table:
            with published_file(
                folder, f"part-{part_id_table['part'][0].as_py():05d}.parquet"
            ) as stream:
                pq.write_table(_to_geo_table(data_table, attribute_schema), stream)
            return pa.table({"written": [data_table.num_rows]})

        grouped_part_ids = (
            spark.range(num_parts, numPartitions=1).toDF("part").groupBy("part")
        )
        row_hash = xxhash64(struct(*attribute_schema.names).cast("string"))
        grouped_rows = df.withColumn("part", pmod(row_hash, lit(num_parts))).groupBy(
            "part"
        )
        row_counts_df = grouped_part_ids.cogroup(grouped_rows).applyInArrow(
            write_part, "written bigint"
        )
        return sum(row.written for row in row_counts_df.collect())


def read_geoparquet(spark: SparkSession, path: str, attribute_schema: str) -> DataFrame:
    """Read the given attribute columns and decode the WKB geometry into `geometry_type` and `polygons`."""
    geometry_schema = StructType.fromDDL(
        f"geometry_type string, polygons {POLYGONS_TYPE}"
    )
    arrow_type = to_arrow_type(geometry_schema)

    @arrow_udf(geometry_schema)
    def decode(geometries: pa.Array) -> pa.Array:
        return pa.array([decode_wkb(wkb) for wkb in geometries.to_pylist()], arrow_type)

    encoded_df = read_with_schema(spark, path, f"{attribute_schema}, geometry binary")
    return (
        encoded_df.withColumn("geometry", decode("geometry"))
        .select("*", "geometry.*")
        .drop("geometry")
    )


def _to_geo_table(table: pa.Table, attribute_schema: pa.Schema) -> pa.Table:
    records = [
        row | {"geometry": encode_wkb(row["geometry_type"], row["polygons"])}
        for row in table.to_pylist()
    ]
    schema = attribute_schema.append(pa.field("geometry", pa.binary())).with_metadata(
        {"geo": json.dumps(GEO_METADATA)}
    )
    return pa.Table.from_pylist(records, schema)
