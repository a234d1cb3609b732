"""Helpers for small files and folders on any cluster file system, using Hadoop's FileSystem API."""

import json
import tempfile
import uuid

from pyspark.sql import SparkSession

from skytally.errors import JobError

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under `spark.checkpoint.dir`, which all executors can access.

    The setting is required except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if checkpoint_dir is None and sc.master.partition("[")[0] != "local":
            raise JobError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="skytally-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder under the shared folder. It is deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    fs, path = _resolve(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def ensure_folder(spark: SparkSession, folder: str) -> str:
    """Create the folder if it does not exist and return its fully qualified URI."""
    fs, path = _resolve(spark, folder)
    fs.mkdirs(path)
    return fs.makeQualified(path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    fs, path = _resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or ()]


def path_exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def read_json(spark: SparkSession, location: str):
    fs, path = _resolve(spark, location)
    stream = fs.open(path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def create_json(spark: SparkSession, location: str, content) -> None:
    """Create a JSON file atomically. Raise `JobError` if it already exists."""
    fs, path = _resolve(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise JobError(f"Cannot create {location}: it exists already.")


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
