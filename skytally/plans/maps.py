"""The analysis job: build the data for the aircraft, cruising density and traffic density maps."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from skytally.dashboard.history import index_idents
from skytally.functions.polygons import centroid
from skytally.plans.transform import TransformOutputs
from skytally.sources.tables import write_output
from skytally.traffic.density import cruising_density, latest_airborne

LAYER_TYPES = {
    "ident": "string",
    "callsign": "string",
    "x": "double",
    "y": "double",
    "amount": "double",
}


def write_map_layers(
    outputs: TransformOutputs, folder: str, untimed_first: bool = False
) -> DataFrame:
    """Overwrite the `aircraft`, `legend`, `density` and `region` layers, and return their union."""
    positions = outputs.positions()
    latest = latest_airborne(positions, untimed_first)
    hexagons = cruising_density(positions)
    regions = (
        outputs.region_metrics()
        .withColumn("centre", centroid("polygons"))
        .select("*", "centre.*")
    )

    aircraft = _write_layer(
        latest,
        folder,
        "aircraft",
        ident="ident",
        callsign="callsign",
        x="longitude",
        y="latitude",
    )
    legend = _write_layer(
        index_idents(aircraft), folder, "legend", ident="ident", amount="list_pos"
    )
    density = _write_layer(
        hexagons, folder, "density", x="centre_lon", y="centre_lat", amount="reports"
    )
    region = _write_layer(
        regions,
        folder,
        "region",
        ident="ident",
        x="centroid_lon",
        y="centroid_lat",
        amount="events_per_hour_per_area",
    )
    return aircraft.union(legend).union(density).union(region)


def _write_layer(
    df: DataFrame, folder: str, layer: str, **source_cols: str
) -> DataFrame:
    """Write one map layer. `source_cols` maps layer columns to input columns; unmapped columns are null."""
    columns = [
        (col(source_cols[name]) if name in source_cols else lit(None))
        .cast(data_type)
        .alias(name)
        for name, data_type in LAYER_TYPES.items()
    ]
    return write_output(df.select(lit(layer).alias("layer"), *columns), folder, layer)
