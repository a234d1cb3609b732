"""Label position reports with the regions that contain them."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_union,
    coalesce,
    col,
    explode_outer,
    get,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from skytally.functions.columns import optimization_barrier, make_struct
from skytally.ingest.reports import has_coordinates
from skytally.operators.border_distance import with_nearest_border
from skytally.operators.polygon_index import PolygonIndex
from skytally.operators.reuse import materialize
from skytally.regions.catalog import OUTSIDE_LABEL, select_regions
from skytally.schemas import COORDINATE_COLUMNS, REPORT_KEY


class Airspace:
    """A set of regions, each with an `ident`, a `region_name` and `polygons`.

    Containment is strict and 2D: a report on a border belongs to neither region, and altitude is ignored.
    The spatial index is built lazily and cached. Labelling is an index lookup, so it also works on streaming
    DataFrames and does not shuffle the reports as long as the index is small enough to broadcast.
    """

    def __init__(self, regions: DataFrame):
        self.regions = regions

    @classmethod
    def of_centres(cls, features: DataFrame) -> "Airspace":
        """Build an airspace from the control centre features of one boundary edition."""
        return cls(select_regions(features))

    @property
    def shapes(self) -> DataFrame:
        return self.regions.select(col("ident").alias("key"), "polygons")

    def enrich(self, reports: DataFrame) -> DataFrame:
        """Return one row per report and containing region. Unmatched reports get one row with the outside label."""
        label_columns = {
            "region_name": col("region.region_name"),
            "ident": coalesce("region.ident", lit(OUTSIDE_LABEL)),
        }
        located_df = self._index.locate(reports).withColumn(
            "region", explode_outer("inside")
        )
        return located_df.withColumns(label_columns).drop("inside", "region")

    def label(self, reports: DataFrame) -> DataFrame:
        """Add a single `ident` to each report, using the one that sorts first where regions overlap."""
        min_ident = coalesce(get("inside", 0)["ident"], lit(OUTSIDE_LABEL))
        return self._index.locate(reports).withColumn("ident", min_ident).drop("inside")

    def label_all(self, reports: DataFrame, output_col: str = "idents") -> DataFrame:
        """Add a sorted, non-empty array of region labels to each report."""
        labels = when(size("inside") > 0, col("inside.ident")).otherwise(
            lit([OUTSIDE_LABEL])
        )
        return self._index.locate(reports).withColumn(output_col, labels).drop("inside")

    def doubtful_labels(self, reports: DataFrame) -> DataFrame:
        """Return reports with ambiguous labels: those in multiple regions or exactly on a border."""
        match_summary = make_struct(
            inside_count=size("inside"),
            border_count=size("border"),
            idents=array_join(
                sort_array(array_union("inside.ident", "border.ident")), ","
            ),
        )
        return (
            self._index.locate(reports, with_borders=True)
            .withColumn("contacts", optimization_barrier(match_summary))
            .select(*REPORT_KEY, *COORDINATE_COLUMNS, "contacts.*")
            .filter("inside_count > 1 OR border_count > 0")
        )

    def nearest_to_outsiders(self, reports: DataFrame) -> DataFrame:
        """Return the nearest region and its planar distance in degrees for each unmatched report with coordinates."""
        positions = self.enrich(reports.filter(has_coordinates()))
        unmatched_df = materialize(
            positions.filter(col("ident") == OUTSIDE_LABEL).select(
                *REPORT_KEY, *COORDINATE_COLUMNS
            )
        )
        return with_nearest_border(unmatched_df, self.shapes).select(
            *REPORT_KEY,
            col("nearest").alias("nearest_ident"),
            F.round("distance", 9).alias("distance_deg")
        )

    @cached_property
    def _index(self) -> PolygonIndex:
        return PolygonIndex(
            self.regions.select(struct("ident", "region_name").alias("key"), "polygons")
        )
