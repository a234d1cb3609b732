"""Validate and parse boundary downloads, which are GeoJSON feature collections that may be malformed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    col,
    desc,
    flatten,
    from_json,
    get_json_object,
    isnull,
    map_filter,
    map_keys,
    posexplode,
    schema_of_variant,
    size,
    sort_array,
    transform,
    when,
)

from skytally.functions.columns import optimization_barrier
from skytally.functions.json_values import parse_json_object
from skytally.functions.polygons import parse_geojson, flatten_vertices


def validate_downloads(downloads: DataFrame) -> DataFrame:
    """Replace `body` with `features`, an array of JSON strings, and `problem`, which is null for valid downloads."""
    features = col("collection.features")
    validation_error = (
        when(isnull("body"), "no_body")
        .when(isnull("collection"), "malformed")
        .when(features.isNull(), "no_feature_list")
        .when(size(features) == 0, "no_features")
    )
    parsed_df = parse_json_object(
        downloads, "collection", col("body"), "features array<string>"
    )
    return parsed_df.select(
        "file_id", "fetched_at", features, validation_error.alias("problem")
    )


def extract_features(validated_downloads: DataFrame) -> DataFrame:
    """Explode valid downloads into one row per feature, with its geometry as JSON and all its properties.

    All property values are stored as strings. `text_properties` lists those that were strings in the source JSON.
    """
    properties = col("properties")
    variant_properties = from_json("feature.properties", "map<string, variant>")
    string_properties = map_filter(
        variant_properties, lambda _, value: schema_of_variant(value) == "STRING"
    )
    return (
        validated_downloads.filter("problem IS NULL")
        .select(
            "file_id",
            "fetched_at",
            posexplode("features").alias("feature_pos", "feature"),
        )
        .withColumn(
            "feature",
            optimization_barrier(
                from_json("feature", "properties string, geometry string")
            ),
        )
        .withColumn(
            "properties", from_json("feature.properties", "map<string, string>")
        )
        .select(
            "file_id",
            "fetched_at",
            col("feature_pos").cast("bigint"),
            properties["OBJECTID"].try_cast("bigint").alias("objectid"),
            properties["IDENT"].alias("ident"),
            properties["NAME"].alias("region_name"),
            col("feature.geometry").alias("geometry_json"),
            properties,
            sort_array(map_keys(string_properties)).alias("text_properties"),
        )
    )


def get_latest_edition(validated_downloads: DataFrame) -> DataFrame:
    """Return the features of the most recently fetched valid download."""
    valid_df = validated_downloads.filter("problem IS NULL")
    return extract_features(
        valid_df.orderBy(desc("fetched_at"), desc("file_id")).limit(1)
    )


def with_shapes(features: DataFrame) -> DataFrame:
    """Add `geometry_type` and `polygons`. Both are null if `geometry_json` cannot be parsed as a polygon."""
    parsed_df = features.withColumn(
        "_shape", optimization_barrier(parse_geojson("geometry_json"))
    )
    return parsed_df.select("*", "_shape.*").drop("_shape")


def unusable_shapes(features: DataFrame) -> DataFrame:
    """Return features without a valid polygon and their `problem`. Any out-of-range vertex invalidates a geometry."""
    validation_error = (
        when(isnull("geometry_json"), "no_geometry")
        .when(
            get_json_object("geometry_json", "$.type").isin("Polygon", "MultiPolygon"),
            "bad_coordinates",
        )
        .otherwise("not_a_polygon")
    )
    invalid_df = with_shapes(features).filter("polygons IS NULL")
    return invalid_df.select(
        "file_id", "feature_pos", "objectid", "ident", validation_error.alias("problem")
    )


def with_shape_stats(features: DataFrame) -> DataFrame:
    """Add each geometry's bounding box and its counts of `polygons`, `rings` and `vertices`."""
    vertices = flatten_vertices("polygons")
    lons = transform(vertices, lambda vertex: vertex[0])
    lats = transform(vertices, lambda vertex: vertex[1])
    return with_shapes(features).select(
        *features.columns,
        "geometry_type",
        array_size("polygons").alias("polygons"),
        array_size(flatten("polygons")).alias("rings"),
        array_size(vertices).alias("vertices"),
        array_min(lons).alias("min_lon"),
        array_min(lats).alias("min_lat"),
        array_max(lons).alias("max_lon"),
        array_max(lats).alias("max_lat"),
    )
