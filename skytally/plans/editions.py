"""The history job: compute point-in-time traffic metrics using the boundary edition in effect for each report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, col, concat, concat_ws, lit, transform

from skytally import schemas
from skytally.functions.epochs import epoch_second, utc_timestamp
from skytally.plans.boundaries import load_boundaries
from skytally.plans.transform import REGION_METRICS
from skytally.regions.airspace import Airspace
from skytally.sources.geoparquet import read_geoparquet, write_geoparquet
from skytally.traffic.rates import Flows

EDITION_METRICS_SCHEMA = (
    f"file_id bigint, further_properties string, {schemas.REGION_METRICS}"
)
IDENTIFYING_PROPERTIES = ["OBJECTID", "IDENT", "NAME"]


def write_edition_metrics(
    reports: DataFrame, downloads: DataFrame, folder: str
) -> DataFrame:
    """Overwrite every edition's region metrics as GeoParquet, including all properties, and read them back.

    An edition is valid from its download until the next one; the earliest also covers all prior reports. Reports
    are assigned by contact time, which is part of their key, so each edition's time filter is pushed down to the
    scan and every report is sorted only once.
    """
    features = load_boundaries(downloads, f"{folder}/boundaries")
    metrics = (
        _compute_edition_metrics(reports.limit(0), features.limit(0))
        if features.isEmpty()
        else None
    )
    for file_id, in_period in _validity_periods(features):
        edition_metrics = _compute_edition_metrics(
            reports.filter(in_period), features.filter(col("file_id") == file_id)
        )
        metrics = (
            edition_metrics if metrics is None else metrics.unionByName(edition_metrics)
        )
    write_geoparquet(metrics, f"{folder}/{REGION_METRICS}")
    return read_geoparquet(
        reports.sparkSession, f"{folder}/{REGION_METRICS}", EDITION_METRICS_SCHEMA
    )


def _validity_periods(features: DataFrame) -> list[tuple[int, Column]]:
    """Return each edition's file id and report filter. Ties on download time are broken by the highest id."""
    fetched_second = epoch_second("fetched_at")
    valid_from = fetched_second + (
        utc_timestamp(fetched_second) < col("fetched_at")
    ).cast("int")
    editions = (
        features.groupBy("fetched_at")
        .agg(F.max("file_id").alias("file_id"))
        .orderBy("fetched_at")
    )
    editions = editions.select("file_id", valid_from).collect()
    has_started = [
        lit(True),
        *(col("last_contact") >= start for _, start in editions[1:]),
        lit(False),
    ]
    return [
        (file_id, has_started[i] & ~has_started[i + 1])
        for i, (file_id, _) in enumerate(editions)
    ]


def _compute_edition_metrics(reports: DataFrame, features: DataFrame) -> DataFrame:
    airspace = Airspace.of_centres(features)
    extra_keys = array_except("text_properties", lit(IDENTIFYING_PROPERTIES))
    extra_props = concat_ws(
        ";",
        transform(
            extra_keys, lambda key: concat(key, lit("="), col("properties")[key])
        ),
    )
    region_features = features.join(
        airspace.regions.select("feature_pos"), "feature_pos", "left_semi"
    )
    metrics = Flows.of_positions(airspace.enrich(reports)).region_metrics(
        airspace.regions
    )
    return region_features.select(
        "file_id", "ident", extra_props.alias("further_properties")
    ).join(metrics, "ident")
