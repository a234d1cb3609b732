"""DataFrame helpers for the corpus operators, which all assume heavy skew: one key may hold a third of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    lit,
    make_valid_utf8,
    pmod,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from skytally.functions.columns import ColumnOrName, as_column
from skytally.operators.reuse import attach_observation
from skytally.operators.tasks import get_shuffle_partitions
from skytally.sources.filesystem import create_scratch_folder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(value: ColumnOrName) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with the replacement character."""
    return make_valid_utf8(coalesce(as_column(value).cast("string"), lit("")))


def word_count(text: ColumnOrName) -> Column:
    """Count the words separated by ASCII whitespace."""
    return regexp_count(sanitize_text(text), lit(WORD_PATTERN)).cast("bigint")


def uniform_hash(*columns: ColumnOrName) -> Column:
    """Hash the given columns to a deterministic value strictly between 0 and 1."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / 2.0**52


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet in shared scratch storage, where it survives executor loss, and read it back."""
    path = f"{create_scratch_folder(df.sparkSession, 'step')}/rows"
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `df` with `stored` and also return the given aggregate metrics, observed during the write."""
    df, observation = attach_observation(df, **metrics)
    return stored(df), observation.get


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: ColumnOrName,
    how: str = "inner",
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per join key.

    `df` is salted by `salt_by`, which should have high cardinality. The lookup table is first joined to the distinct
    salted keys, so only hot keys are replicated, once per salt. The join keys of `df` are read twice.
    """
    salt_col = unique_column_name(df, "_salt")
    salted_df = df.withColumn(
        salt_col, pmod(xxhash64(salt_by), lit(get_shuffle_partitions(df)))
    )
    salted_keys = salted_df.select(*keys, salt_col).distinct()
    return salted_df.join(
        salted_keys.join(lookup_df, list(keys)), [*keys, salt_col], how
    ).drop(salt_col)


def in_blocks(
    df: DataFrame, keys: Sequence[str], hash_col: str, rows_per_block: int
) -> DataFrame:
    """Hash-partition each key's rows by `hash_col` into blocks of roughly `rows_per_block` rows.

    Adds `block` (the row's block index) and `blocks` (the number of blocks for its key).
    """
    block_counts = df.groupBy(*keys).agg(
        ceil(count("*") / rows_per_block).alias("blocks")
    )
    return salted_lookup_join(df, block_counts, keys, hash_col).withColumn(
        "block", pmod(xxhash64(hash_col), "blocks")
    )


def hash_range_bucket(df: DataFrame, hash_col: ColumnOrName) -> Column:
    """Bucket a 64-bit hash into equal-width, order-preserving ranges, at least one per shuffle partition."""
    return shiftright(hash_col, 64 - get_shuffle_partitions(df).bit_length())
