"""Landing zone readers: Parquet file streams and downloaded documents read as whole files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    regexp_replace,
    shiftleft,
    unix_millis,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from skytally.functions.epochs import to_utc_ntz
from skytally.sources.filesystem import ensure_folder

_MODIFICATION_TIME_COLUMN = "_metadata.file_modification_time"
_NAME_HASH_BITS = 20
# Matches file names with one sequence number or timestamp, such as poll-000928.json or 2025-03-09T10:00:00.json.
_NUMBERED_NAME_PATTERN = r"^\D*(\d[-_:.T]?){1,18}\D*$"


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files in a folder, oldest first."""
    return (
        _create_stream_reader(spark, folder, files_per_batch)
        .schema(schema)
        .parquet(folder)
    )


def read_response_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream feed responses from a folder with one JSON body per file."""
    documents = _create_stream_reader(spark, folder, files_per_batch).text(
        folder, wholetext=True
    )
    return documents.select(
        _arrival_id().alias("response_id"),
        to_utc_ntz(_MODIFICATION_TIME_COLUMN).alias("polled_at"),
        lit(200).alias("http_status"),
        col("value").alias("body"),
    )


def read_boundary_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read boundary downloads from single-line or multiline GeoJSON files, one row per file."""
    return spark.read.text(path, wholetext=True).select(
        _arrival_id().alias("file_id"),
        to_utc_ntz(_MODIFICATION_TIME_COLUMN).alias("fetched_at"),
        col("value").alias("body"),
    )


def _create_stream_reader(
    spark: SparkSession, folder: str, files_per_batch: int | None
) -> DataStreamReader:
    """Return a stream reader, creating the folder if needed so that the reader can start before the writer."""
    ensure_folder(spark, folder)
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )


def _arrival_id() -> Column:
    """Derive a sortable file ID from the number in the file name, which stays stable when files are copied.

    Other files fall back to their modification time in milliseconds, with a hash of the name as a tiebreaker.
    """
    file_name = col("_metadata.file_name")
    name_based_id = regexp_replace(url_decode(file_name), r"\D", "").try_cast("bigint")
    time_based_id = shiftleft(
        unix_millis(_MODIFICATION_TIME_COLUMN), _NAME_HASH_BITS
    ) + pmod(xxhash64(file_name), lit(2**_NAME_HASH_BITS))
    return when(
        url_decode(file_name).rlike(_NUMBERED_NAME_PATTERN), name_based_id
    ).otherwise(time_based_id)
