"""A day-ahead forecast of each region's hourly entrances and exits.

A single region's hourly counts are too noisy to show daily seasonality, but the aggregate of all regions does.
Seasonality and trend are therefore fitted on the whole network, and each region is regressed on that fit.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    greatest,
    inline,
    lit,
    max_by,
    median,
    percentile,
    pmod,
    regr_intercept,
    regr_slope,
    struct,
    try_divide,
    zeroifnull,
)

from skytally.functions.epochs import HOUR, epoch_second, period_index
from skytally.models.training import mean_error, report_quality
from skytally.operators.reuse import prepare_lookup, materialize_with_metrics

HOURS_PER_DAY = 24
MIN_SERIES_HOURS = 72
# Shrinkage strength: a region's hour-of-day effect gets half weight after this many days of observations.
LOOKBACK_DAYS = 12


def forecast_events(hourly_df: DataFrame, model_dir: str) -> DataFrame:
    """Forecast the last day of an hourly series from earlier days, alongside a previous-day baseline."""
    series_df = _with_relative_day(hourly_df)
    forecasts_df = _fit_regions(series_df.filter("day < 0"))
    holdout_df = series_df.filter("day = 0").withColumnRenamed(
        "events", "actual_events"
    )
    output_columns = (
        "ident",
        "hour_start",
        "actual_events",
        "baseline_events",
        "predicted_events",
    )
    return report_quality(
        holdout_df.join(forecasts_df, ["ident", "hour_of_day"]).select(*output_columns),
        model_dir,
        held_out=count("*"),
        mean_error=mean_error("predicted_events", "actual_events"),
        baseline_mean_error=mean_error("baseline_events", "actual_events"),
    )


def _with_relative_day(hourly_df: DataFrame) -> DataFrame:
    """Add `day`: 0 for the last 24 hours, -1 for the 24 before, and so on. Return no rows if the series is too short."""
    events = (col("entrances") + col("exits")).alias("events")
    series_df, bounds = materialize_with_metrics(
        hourly_df.select(
            "ident",
            "hour_start",
            period_index(epoch_second("hour_start"), HOUR).alias("hour"),
            events,
        ),
        first=zeroifnull(F.min("hour")),
        end=zeroifnull(F.max("hour") + 1),
    )
    day = floor((col("hour") - bounds["end"]) / HOURS_PER_DAY) + 1
    valid_df = series_df.filter(
        lit(bounds["end"] - bounds["first"] >= MIN_SERIES_HOURS)
    )
    return valid_df.withColumns(
        {"day": day, "hour_of_day": pmod("hour", lit(HOURS_PER_DAY))}
    )


def _fit_regions(history_df: DataFrame) -> DataFrame:
    """Return the day 0 prediction and the previous-day baseline for each region and hour of day.

    A region's events are regressed on the network's expected traffic. Residual medians then shift the
    prediction from the mean to the median and add the region's own hour-of-day effect.
    """
    region_window = Window.partitionBy("ident")
    events = col("events")
    slope = col("response")
    residual = col("surprise")
    zero = lit(0.0)
    expected = col("rhythm") * greatest(col("level") + col("growth") * col("day"), zero)
    expected_next = col("rhythm") * greatest("level", zero)
    regression_forecast = F.max(
        col("base") + col("typical_surprise") + slope * expected_next
    )
    hourly_effect = (
        median(residual - col("typical_surprise"))
        * count("*")
        / (count("*") + LOOKBACK_DAYS)
    )
    return (
        history_df.join(
            prepare_lookup(_fit_network_seasonality(history_df)), "hour_of_day"
        )
        .withColumn(
            "response", greatest(regr_slope(events, expected).over(region_window), zero)
        )
        .withColumn("base", avg(events - slope * expected).over(region_window))
        .withColumn("surprise", events - col("base") - slope * expected)
        .withColumn("typical_surprise", percentile(residual, 0.5).over(region_window))
        .groupBy("ident", "hour_of_day")
        .agg(
            greatest(regression_forecast + hourly_effect, zero).alias(
                "predicted_events"
            ),
            max_by(events, "day").alias("baseline_events"),
        )
    )


def _fit_network_seasonality(history_df: DataFrame) -> DataFrame:
    """Return the mean traffic per hour of day (`rhythm`) and the linear trend `level + growth * day` that scales it."""
    hourly_fit_df = history_df.groupBy("hour_of_day").agg(
        avg("events").alias("rhythm"),
        zeroifnull(regr_slope("events", "day")).alias("slope"),
        coalesce(regr_intercept("events", "day"), avg("events")).alias("intercept"),
    )
    daily_fit_df = hourly_fit_df.agg(
        collect_list(struct("hour_of_day", "rhythm")).alias("hours"),
        zeroifnull(try_divide(F.sum("intercept"), F.sum("rhythm"))).alias("level"),
        zeroifnull(try_divide(F.sum("slope"), F.sum("rhythm"))).alias("growth"),
    )
    return daily_fit_df.select(inline("hours"), "level", "growth")
