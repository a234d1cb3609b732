"""Impute geometric altitude for reports that only have a pressure altitude."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, when

from skytally.models.training import (
    feature_vector,
    fit_and_reload,
    holdout_cut,
    mean_error,
    report_quality,
)
from skytally.operators.reuse import materialize_with_metrics
from skytally.schemas import REPORT_KEY


def impute_altitude(reports: DataFrame, model_dir: str) -> DataFrame:
    """Predict geometric altitude for airborne reports that lack one or belong to the holdout set.

    A linear regression predicts the correction to the pressure altitude. With no training data, the correction is 0.
    """
    airborne = reports.filter(
        "NOT on_ground AND baro_altitude IS NOT NULL AND latitude IS NOT NULL"
    )
    has_geo_altitude = isnotnull("geo_altitude")
    examples, metrics = materialize_with_metrics(
        airborne.select(*REPORT_KEY, "geo_altitude", "baro_altitude", "latitude"),
        cut=holdout_cut("last_contact"),
        can_train=F.min(when(has_geo_altitude, col("last_contact")))
        < holdout_cut("last_contact"),
    )
    examples = examples.withColumn("features", _features())
    is_training = has_geo_altitude & (col("last_contact") < metrics["cut"])

    if metrics["can_train"]:
        training = examples.filter(is_training).withColumn(
            "label", col("geo_altitude") - col("baro_altitude")
        )
        model = fit_and_reload(
            LinearRegression(solver="normal", regParam=1e-4), training, model_dir
        )
        predictions = model.transform(examples.filter(~is_training))
    else:
        predictions = examples.withColumn("prediction", lit(0.0))

    predicted_altitude = (col("baro_altitude") + col("prediction")).alias(
        "predicted_altitude"
    )
    return report_quality(
        predictions.select(
            *REPORT_KEY, "geo_altitude", predicted_altitude, "baro_altitude"
        ),
        model_dir,
        held_out=count("geo_altitude"),
        mean_error_m=mean_error("predicted_altitude", "geo_altitude"),
        baseline_mean_error_m=mean_error("baro_altitude", "geo_altitude"),
    ).drop("baro_altitude")


def _features() -> Column:
    """Build the feature vector. Warm air expands, so the correction grows with altitude and towards the equator."""
    scaled_altitude = col("baro_altitude") / 1e4
    scaled_latitude = F.abs("latitude") / 90
    return feature_vector(
        [
            scaled_altitude,
            scaled_latitude,
            scaled_altitude * scaled_latitude,
            scaled_altitude * scaled_latitude**2,
        ]
    )
