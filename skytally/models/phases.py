"""Flight phase clustering on speed, climb rate and altitude, instead of a fixed cruising threshold."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    lit,
    rint,
    stddev_pop,
    when,
    zeroifnull,
)

from skytally.models.training import SEED, feature_vector, k_means
from skytally.operators.reuse import materialize, materialize_with_metrics
from skytally.schemas import REPORT_KEY
from skytally.sources.filesystem import create_json

NUM_PHASES = 5
FEATURE_COLUMNS = ("velocity", "vertical_rate", "geo_altitude")

# Most k-means runs converge to a suboptimal local optimum, because level cruise dominates the data.
_NUM_RESTARTS = 8
_BINS_PER_STDDEV = 16
# Fixed for reproducibility, because k-means initialisation depends on the partitioning.
_HISTOGRAM_PARTITIONS = 4

Centroid = list[float]


def cluster_phases(
    reports_df: DataFrame, model_dir: str, num_phases: int = NUM_PHASES
) -> DataFrame:
    """Assign a `phase` to each airborne report with no missing features, numbered by ascending mean altitude.

    K-means runs on a fine-grained histogram of the standardised features, so the cost per iteration is
    independent of the number of reports. The scaling parameters and centroids are saved to phases.json.
    """
    points_df, scaling = _standardise_features(
        reports_df.filter("NOT on_ground")
        .select(*REPORT_KEY, *FEATURE_COLUMNS)
        .dropna()
    )
    centroids = _fit_best_centroids(points_df, num_phases)
    clustered_df = points_df.withColumn("cluster", _nearest_centroid_index(centroids))

    mean_altitudes = (
        clustered_df.groupBy("cluster")
        .agg(F.round(avg("geo_altitude"), 9).alias("altitude"))
        .collect()
    )
    cluster_order = [
        row.cluster
        for row in sorted(mean_altitudes, key=lambda row: (row.altitude, row.cluster))
    ]
    model = {
        "scaling": scaling,
        "centres": [
            dict(zip(FEATURE_COLUMNS, centroids[cluster])) for cluster in cluster_order
        ],
    }
    create_json(reports_df.sparkSession, f"{model_dir}/phases.json", model)

    phase = array_position(lit(cluster_order).cast("array<bigint>"), col("cluster")) - 1
    return clustered_df.select(*REPORT_KEY, phase.cast("int").alias("phase"))


def _standardise_features(points_df: DataFrame) -> tuple[DataFrame, dict]:
    """Return the points with features scaled to z-scores, and each feature's mean and standard deviation."""

    def compute_mean_and_stddev(name: str) -> Column:
        stddev = when(F.min(name) < F.max(name), stddev_pop(name)).otherwise(1.0)
        return array(zeroifnull(avg(name)), stddev)

    points_df, metrics = materialize_with_metrics(
        points_df, **{name: compute_mean_and_stddev(name) for name in FEATURE_COLUMNS}
    )
    # Floating-point sums depend on row order, so round to nine significant digits.
    scaling = {
        name: {"mean": float(f"{mean:.9g}"), "deviation": float(f"{stddev:.9g}")}
        for name, (mean, stddev) in metrics.items()
    }
    scaled_columns = {
        name: (col(name) - stats["mean"]) / stats["deviation"]
        for name, stats in scaling.items()
    }
    return points_df.withColumns(scaled_columns), scaling


def _fit_best_centroids(points_df: DataFrame, num_phases: int) -> list[Centroid]:
    bins = [
        (rint(col(name) * _BINS_PER_STDDEV) / _BINS_PER_STDDEV).alias(name)
        for name in FEATURE_COLUMNS
    ]
    histogram_df = materialize(
        points_df.groupBy(*bins)
        .count()
        .repartition(_HISTOGRAM_PARTITIONS, *FEATURE_COLUMNS)
        .sortWithinPartitions(*FEATURE_COLUMNS)
        .select(feature_vector(FEATURE_COLUMNS).alias("features"), "count")
    )
    if histogram_df.isEmpty():
        return [[0.0] * len(FEATURE_COLUMNS)]
    estimators = [
        k_means(num_phases, SEED + restart, weightCol="count", maxIter=100, tol=5e-3)
        for restart in range(_NUM_RESTARTS)
    ]
    with ThreadPoolExecutor(_NUM_RESTARTS) as pool:
        best_model = min(
            pool.map(lambda estimator: estimator.fit(histogram_df), estimators),
            key=lambda model: model.summary.trainingCost,
        )
    return sorted(
        centroid.round(9).tolist() for centroid in best_model.clusterCenters()
    )


def _nearest_centroid_index(centroids: list[Centroid]) -> Column:
    """Return the zero-based index of the centroid nearest to each point."""
    features = [col(name) for name in FEATURE_COLUMNS]
    squared_distances = array(
        *(
            sum((value - coord) ** 2 for value, coord in zip(features, centroid))
            for centroid in centroids
        )
    )
    return array_position(squared_distances, array_min(squared_distances)) - 1
