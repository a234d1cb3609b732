"""Jobs that load boundary downloads and relabel history using the latest edition."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, count

from skytally.functions.columns import optimization_barrier, make_struct
from skytally.operators.reuse import materialize, materialize_with_metrics
from skytally.plans.transform import POSITIONS
from skytally.regions.airspace import Airspace
from skytally.regions.boundaries import (
    validate_downloads,
    extract_features,
    get_latest_edition,
    unusable_shapes,
)
from skytally.schemas import COORDINATE_COLUMNS, REPORT_KEY, STATE_COLUMNS
from skytally.sources.tables import write_with_metrics, write_output

log = logging.getLogger(__name__)

LABEL_CHANGES_SCHEMA = (
    "icao24 string, last_contact bigint, old_idents string, new_idents string"
)


def load_boundaries(
    downloads: DataFrame, folder: str, newest_only: bool = False
) -> DataFrame:
    """Overwrite the `features` table, quarantine invalid downloads in `unusable`, and return the features.

    Features without a valid polygon are retained, and are also written to `unusable_shapes`.
    """

    def quarantine(df: DataFrame, table_name: str, description: str) -> None:
        _, metrics = write_with_metrics(df, folder, table_name)
        if metrics["row_count"]:
            log.warning(
                "%d boundary %s are unusable; see %s/%s",
                metrics["row_count"],
                description,
                folder,
                table_name,
            )

    validated = materialize(validate_downloads(downloads))
    quarantine(
        validated.filter("problem IS NOT NULL").drop("features"),
        "unusable",
        "downloads",
    )
    features = write_output(
        get_latest_edition(validated) if newest_only else extract_features(validated),
        folder,
        "features",
    )
    quarantine(unusable_shapes(features), "unusable_shapes", "shapes")
    return features


def relabel_history(
    reports: DataFrame, old_airspace: Airspace, downloads: DataFrame, folder: str
) -> DataFrame:
    """Overwrite the positions in `folder` using the latest valid edition, and return the changed labels.

    If no download is valid, the positions are left unchanged.
    """
    features, metrics = materialize_with_metrics(
        get_latest_edition(validate_downloads(downloads)), found=count("*")
    )
    if not metrics["found"]:
        log.warning("No boundary download is usable, so nothing is relabelled")
        return reports.sparkSession.createDataFrame([], LABEL_CHANGES_SCHEMA)

    new_airspace = Airspace.of_centres(features)
    positions = write_output(
        new_airspace.enrich(reports.select(*STATE_COLUMNS)), folder, POSITIONS
    )
    # Two extra lookups per stored position are far cheaper than joining the old and new labels on the report key.
    labelled = new_airspace.label_all(
        old_airspace.label_all(
            positions.select(*REPORT_KEY, *COORDINATE_COLUMNS), "old"
        ),
        "new",
    )
    labels = make_struct(
        old_idents=array_join("old", ","), new_idents=array_join("new", ",")
    )
    return (
        labelled.withColumn("labels", optimization_barrier(labels))
        .select(*REPORT_KEY, "labels.*")
        .filter("old_idents != new_idents")
        .distinct()
    )
