"""Model queries. Each saves its model and quality report to `model_dir` if given, which must be a new directory."""

from pyspark.sql import DataFrame, SparkSession

from skytally.dataset import Dataset
from skytally.models.altitude import impute_altitude
from skytally.models.exit_examples import ExitExamples
from skytally.models.exits import predict_next_region, predict_time_to_exit
from skytally.models.forecast import forecast_events
from skytally.models.oddity import score_flights
from skytally.models.phases import cluster_phases
from skytally.sources.filesystem import create_scratch_folder
from skytally.traffic.rates import hourly_traffic


def next_region_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict the next region for each aircraft seen in the last two days."""
    dataset = Dataset(spark, data_dir)
    return predict_next_region(
        ExitExamples.of(dataset.fixes, dataset.airspace),
        _resolve_model_dir(spark, model_dir),
    )


def time_to_exit_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict how soon each aircraft seen in the last two days will leave its region."""
    dataset = Dataset(spark, data_dir)
    return predict_time_to_exit(
        ExitExamples.of(dataset.fixes, dataset.airspace),
        _resolve_model_dir(spark, model_dir),
    )


def traffic_forecast(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Forecast each region's hourly entrances and exits for the last day from the preceding days."""
    dataset = Dataset(spark, data_dir)
    return forecast_events(
        hourly_traffic(dataset.positions, dataset.airspace.regions),
        _resolve_model_dir(spark, model_dir),
    )


def altitude_imputation(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Impute geometric altitudes so that reports missing one can be included in the cruising map."""
    return impute_altitude(
        Dataset(spark, data_dir).reports, _resolve_model_dir(spark, model_dir)
    )


def flight_phase_clusters(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Assign a flight phase to each airborne report."""
    return cluster_phases(
        Dataset(spark, data_dir).reports, _resolve_model_dir(spark, model_dir)
    )


def unusual_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score flights by how far their path, speed and region sequence deviate from normal traffic."""
    return score_flights(Dataset(spark, data_dir).labelled_fixes)


def _resolve_model_dir(spark: SparkSession, model_dir: str | None) -> str:
    return model_dir or create_scratch_folder(spark, "model")
