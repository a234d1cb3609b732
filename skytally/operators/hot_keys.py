"""A salted equi-join for skewed keys whose join output, rather than input size, would overload one task."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from skytally.operators.reuse import (
    broadcast_if_small,
    materialize_with_metrics,
    total_bytes,
)
from skytally.operators.tasks import get_shuffle_partitions

ROWS_PER_SALT_BUCKET = 1000


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_key: str,
    rows_per_bucket: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Inner join on a numeric `join_key`, salting each hot key in proportion to its left-side row count.

    Adaptive query execution splits partitions by byte size, so it misses small keys with very many matches.
    The left rows of a hot key are hashed into salt buckets and its right rows are replicated to every bucket, so
    no match is lost or duplicated. `left_df` is read twice.
    """
    bucket_counts_df = left_df.groupBy(join_key).agg(
        ceil(count("*") / rows_per_bucket).alias("_shares")
    )
    hot_keys_df, metrics = materialize_with_metrics(
        bucket_counts_df.filter("_shares > 1"), size_bytes=total_bytes()
    )
    if not metrics["size_bytes"]:
        return left_df.join(right_df, join_key)

    hot_keys_df = broadcast_if_small(hot_keys_df, metrics["size_bytes"])
    num_buckets = coalesce("_shares", lit(1))
    salted_df = left_df.join(hot_keys_df, join_key, "left").withColumn(
        "_share", pmod(xxhash64(*left_df.columns), num_buckets)
    )
    replicated_df = right_df.join(hot_keys_df, join_key, "left").withColumn(
        "_share", explode(sequence(lit(0), num_buckets - 1))
    )
    # Salt buckets are small in bytes, so Spark would coalesce them without a fixed partition count on both sides.
    num_partitions = get_shuffle_partitions(left_df)
    salted_df, replicated_df = (
        df.drop("_shares").repartition(num_partitions, join_key, "_share")
        for df in (salted_df, replicated_df)
    )
    return salted_df.join(replicated_df, [join_key, "_share"]).drop("_share")
