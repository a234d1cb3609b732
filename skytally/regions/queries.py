"""Queries on the boundary layer and its spatial joins with position reports."""

from pyspark.sql import DataFrame, SparkSession

from skytally.dataset import Dataset
from skytally.functions.polygons import area_km2, centroid
from skytally.regions.boundaries import with_shapes
from skytally.sources.tables import read_table


def region_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boundary record selected for each control centre."""
    return Dataset(spark, data_dir).airspace.regions.drop("polygons", "properties")


def feature_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's area in square kilometres, using an equal-area projection."""
    features = with_shapes(read_table(spark, data_dir, "airspace_features"))
    return features.select("objectid", "ident", area_km2("polygons").alias("area_km2"))


def feature_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's centroid for label placement."""
    features = with_shapes(read_table(spark, data_dir, "airspace_features"))
    return features.withColumn("centre", centroid("polygons")).select(
        "objectid", "ident", "centre.*"
    )


def spatial_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each current report with the control centre that contains it."""
    return Dataset(spark, data_dir).positions


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports whose label is ambiguous because centres overlap or the report is on a border."""
    dataset = Dataset(spark, data_dir)
    return dataset.airspace.doubtful_labels(dataset.reports)


def nearest_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest centre and its distance for each report outside all centres."""
    dataset = Dataset(spark, data_dir)
    return dataset.airspace.nearest_to_outsiders(dataset.reports)
