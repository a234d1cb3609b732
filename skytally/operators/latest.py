"""Deduplication and top-N selection by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, desc, lit, xxhash64

from skytally.functions.columns import ColumnOrName

# Keys with at most this many rows do not overload a task.
HOT_KEY_THRESHOLD = 10_000
_MAX_TRACKED_KEYS = 1000


def top_n_per_key(
    df: DataFrame,
    key_columns: Sequence[str],
    order: Sequence[ColumnOrName],
    keep: int = 1,
) -> DataFrame:
    """Return the first `keep` rows for each key in the given order. Null is treated as a regular key value.

    Spark also applies the limit before the shuffle (WindowGroupLimit), so each task shuffles at most `keep`
    rows per key. Even a key with a third of all rows therefore causes no skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_columns).orderBy(*order))
    return (
        df.withColumn("_place", row_number).filter(col("_place") <= keep).drop("_place")
    )


def deduplicate_by_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row per key, assuming rows with the same key are identical. Cheaper than `distinct` on wide rows."""
    return top_n_per_key(df, key_columns, order=key_columns[:1])


def latest_per_key(
    df: DataFrame, key_columns: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version for each key. Null versions rank lowest."""
    return top_n_per_key(df, key_columns, [desc(column) for column in version_columns])


def hot_key_hashes(key_columns: Sequence[str]) -> Column:
    """Return an aggregate listing the hashes of keys above `HOT_KEY_THRESHOLD` rows, estimated with a fixed-size sketch."""
    top_keys = call_function(
        "approx_top_k",
        xxhash64(*key_columns),
        lit(_MAX_TRACKED_KEYS),
        lit(_MAX_TRACKED_KEYS),
    )
    return F.filter(top_keys, lambda entry: entry["count"] > HOT_KEY_THRESHOLD)["item"]


def deduplicate_hot_keys(
    df: DataFrame,
    key_columns: Sequence[str],
    version_columns: Sequence[str],
    hot_hashes: Sequence[int],
) -> DataFrame:
    """Keep only the latest row for each hot key (see `hot_key_hashes`), and all rows for other keys.

    Spark does not push a limit below an explicit repartition. This prevents hot keys from skewing such a shuffle,
    and never changes the result of a subsequent `latest_per_key`.
    """
    if not hot_hashes:
        return df
    is_hot_key = xxhash64(*key_columns).isin(*hot_hashes)
    return df.filter(~is_hot_key).unionByName(
        latest_per_key(df.filter(is_hot_key), key_columns, version_columns)
    )
