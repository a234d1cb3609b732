"""Predict where and when an aircraft will leave its current region.

With no training data, both models fall back to dead reckoning, which assumes constant heading and speed.
"""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrays_zip,
    avg,
    coalesce,
    col,
    concat,
    cos,
    count,
    equal_null,
    exp,
    floor,
    greatest,
    lit,
    log,
    log1p,
    mode,
    octet_length,
    radians,
    signum,
    sin,
    when,
    zeroifnull,
)

from skytally.models.exit_examples import ExitExamples
from skytally.models.training import (
    SEED,
    feature_vector,
    fit_and_reload,
    mean_error,
    report_quality,
)
from skytally.operators.reuse import prepare_lookup, materialize
from skytally.schemas import COORDINATE_COLUMNS
from skytally.sources.filesystem import create_json, read_json

# Turn rates up to this threshold, in degrees per minute, count as straight flight.
TURNING_RATE = 1.5
# Minimum speed for dead reckoning, in metres per second. Also used when the speed is null.
MIN_FLIGHT_SPEED_MS = 50.0

_FEATURE_BUCKETS = 2**14
_POINT_KEY = ("icao24", "time_position", "ident")


def predict_next_region(examples: ExitExamples, model_dir: str) -> DataFrame:
    """Predict the next region with Naive Bayes over course and look-ahead features.

    The evaluation baseline is each region's most common exit.
    """
    if examples.answers:
        predictions = _classify(examples, model_dir)
    else:
        predictions = examples.held_out.withColumn("predicted_next", col("ahead"))

    baseline = examples.training.groupBy("ident").agg(
        mode("actual_next", deterministic=True).alias("usual_next")
    )
    with_baseline = predictions.join(
        prepare_lookup(baseline, octet_length(concat(*baseline.columns))),
        "ident",
        "left",
    )
    return report_quality(
        with_baseline.select(
            *_POINT_KEY, "actual_next", "predicted_next", "usual_next"
        ),
        model_dir,
        held_out=count("*"),
        accuracy=_accuracy("predicted_next"),
        baseline_accuracy=_accuracy("usual_next"),
    ).drop("usual_next")


def predict_time_to_exit(examples: ExitExamples, model_dir: str) -> DataFrame:
    """Predict the time to exit with a regression tree, evaluated against the training median as a baseline.

    The target is log-transformed so that a few very long visits do not bias all predictions upwards.
    """
    if examples.answers:
        features = _timing_features().alias("features")
        training = materialize(
            examples.training.select(features, log("actual_s").alias("label"))
        )
        tree = DecisionTreeRegressor(
            maxDepth=9, maxBins=64, minInstancesPerNode=40, seed=SEED
        )
        scored = fit_and_reload(tree, training, model_dir).transform(
            examples.held_out.select("*", features)
        )
        predictions = scored.withColumn("predicted_s", exp("prediction"))
    else:
        predictions = examples.held_out.withColumn(
            "predicted_s", _dead_reckoning_seconds()
        )

    median = examples.training.agg(zeroifnull(F.median("actual_s"))).first()[0]
    return report_quality(
        predictions.select(*_POINT_KEY, "actual_s", "predicted_s"),
        model_dir,
        held_out=count("*"),
        mean_error_s=mean_error("predicted_s", "actual_s"),
        baseline_mean_error_s=mean_error(lit(median), "actual_s"),
    )


def _classify(examples: ExitExamples, model_dir: str) -> DataFrame:
    """Fit the classifier and add `predicted_next` to held-out points: the top class other than the current region."""
    spark = examples.training.sparkSession
    label_index = array_position(lit(examples.answers), col("actual_next")) - 1
    training = _with_hashed_features(examples.training).withColumn("label", label_index)
    model = fit_and_reload(NaiveBayes(smoothing=0.1), training, model_dir)
    create_json(spark, f"{model_dir}/answers.json", examples.answers)

    class_labels = lit(read_json(spark, f"{model_dir}/answers.json"))
    class_scores = arrays_zip(
        vector_to_array("rawPrediction").alias("score"), class_labels.alias("answer")
    )
    best_next_region = array_max(
        F.filter(class_scores, lambda candidate: candidate["answer"] != col("ident"))
    )["answer"]
    held_out = model.transform(_with_hashed_features(examples.held_out))
    return held_out.withColumn("predicted_next", coalesce(best_next_region, "ahead"))


def _with_hashed_features(examples: DataFrame) -> DataFrame:
    """Add a `features` vector of hashed categorical feature crosses at several granularities."""
    turn_rate = col("turn_per_minute")
    turn_direction = when(F.abs(turn_rate) > TURNING_RATE, signum(turn_rate)).otherwise(
        0
    )

    def bin_column(column: str, bin_width: int) -> Column:
        return floor(col(column) / bin_width)

    feature_crosses = [
        ("ahead",),
        ("ident", "ahead"),
        ("ident", "ahead", turn_direction),
        ("ident", "ahead", bin_column("sector", 3)),
        ("ident", turn_direction, bin_column("sector", 3)),
        (
            "ahead",
            bin_column("cell_x", 4),
            bin_column("cell_y", 4),
            bin_column("sector", 6),
        ),
    ]
    terms = array(
        *(F.hash(lit(index), *columns) for index, columns in enumerate(feature_crosses))
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_FEATURE_BUCKETS
    )
    return hashing_tf.transform(examples.withColumn("terms", terms))


def _timing_features() -> Column:
    heading = radians("heading")
    time_in_region = col("time_position") - col("run_start")
    lookahead_features = (log1p(_dead_reckoning_seconds()), "ahead_km")
    motion_features = (
        "speed",
        "baro_altitude",
        "vertical_rate",
        F.abs("turn_per_minute"),
        sin(heading),
        cos(heading),
    )
    return feature_vector(
        [*lookahead_features, *motion_features, time_in_region, *COORDINATE_COLUMNS]
    )


def _dead_reckoning_seconds() -> Column:
    return 1000 * col("ahead_km") / greatest("speed", lit(MIN_FLIGHT_SPEED_MS))


def _accuracy(prediction_column: str) -> Column:
    return avg(equal_null(prediction_column, "actual_next").cast("int"))
