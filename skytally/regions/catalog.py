"""Select one boundary record for each control centre."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, lit
from pyspark.sql.types import StructType

from skytally import schemas
from skytally.operators.latest import top_n_per_key
from skytally.regions.boundaries import with_shapes

# The 20 air route traffic control centres of the contiguous United States.
CENTRE_IDENTS = tuple(
    "ZAB ZAU ZBW ZDC ZDV ZFW ZHU ZID ZJX ZKC ZLA ZLC ZMA ZME ZMP ZNY ZOA ZOB ZSE ZTL".split()
)
# Centres with both full and partial boundaries in the layer, mapped to the `objectid` of the full boundary.
PINNED_RECORDS = {"ZNY": 114}
# Label for reports outside all regions.
OUTSIDE_LABEL = "Outside National Airspace"


def select_regions(
    features: DataFrame,
    idents: Sequence[str] = CENTRE_IDENTS,
    pinned_records: Mapping[str, int] = PINNED_RECORDS,
) -> DataFrame:
    """Return one record per requested ident, with its geometry and properties.

    Pinned idents use their pinned record, and others use the first in document order. An ident whose pinned
    record is missing is omitted, because a partial boundary must not replace the full one.
    """
    is_candidate = col("ident").isin(*idents)
    for ident, objectid in pinned_records.items():
        is_candidate &= (col("ident") != ident) | (col("objectid") == objectid)
    selected_df = top_n_per_key(
        features.filter(is_candidate), ["ident"], ["feature_pos", "objectid"]
    )
    id_columns = ("ident", "objectid", "feature_pos", "region_name")
    return with_shapes(selected_df).select(
        *id_columns,
        "geometry_type",
        "polygons",
        _properties_column(features).alias("properties")
    )


def _properties_column(features: DataFrame) -> Column:
    """Return the `properties` column if present, otherwise a string map of the columns not in `schemas.FEATURES`."""
    if "properties" in features.columns:
        return col("properties")
    schema_columns = StructType.fromDDL(schemas.FEATURES).names
    entries = [
        (lit(name), features[name].cast("string"))
        for name in features.columns
        if name not in schema_columns
    ]
    return create_map(*(column for entry in entries for column in entry)).cast(
        "map<string, string>"
    )


def all_inside_regions(*label_columns: str) -> Column:
    """Return a predicate that is true when none of the columns equals the outside label."""
    return reduce(and_, (col(name) != OUTSIDE_LABEL for name in label_columns))
