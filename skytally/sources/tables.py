"""Plain Parquet tables: inputs read with an explicit schema, and outputs overwritten on each run."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr, isnotnull, when
from pyspark.sql.types import StructType

from skytally import schemas
from skytally.errors import JobError, failing_as
from skytally.operators.reuse import attach_observation
from skytally.sources.keyed_table import day_of

log = logging.getLogger(__name__)

FIX_DAY = "fix_day"
TABLE_SCHEMAS = {
    "state_reports": schemas.REPORTS,
    "stored_states": schemas.STATES,
    "topic_messages": schemas.MESSAGES,
    "poll_responses": schemas.RESPONSES,
    "airspace_features": schemas.LAYER_FEATURES,
    "boundary_files": schemas.BOUNDARY_FILES,
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from `data_dir`, stored as a Parquet file or folder."""
    return read_with_schema(
        spark, table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def read_with_schema(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    with failing_as(f"read {path}"):
        return spark.read.schema(schema).parquet(path)


def read_validated(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Like `read_with_schema`, but raise `JobError` for missing columns instead of filling them with nulls."""
    missing_columns = set(StructType.fromDDL(schema).names) - set(
        read_column_names(spark, path)
    )
    if missing_columns:
        raise JobError(
            f"Cannot read {path}: it lacks the columns {', '.join(sorted(missing_columns))}."
        )
    return read_with_schema(spark, path, schema)


def read_column_names(spark: SparkSession, path: str) -> list[str]:
    with failing_as(f"read {path}"):
        return spark.read.parquet(path).columns


def with_fix_day(df: DataFrame) -> DataFrame:
    """Add the UTC date of the position fix as the output partition column. It is null if the fix time is missing."""
    return df.withColumn(
        FIX_DAY, when(isnotnull("time_position"), expr(day_of("time_position")))
    )


def rebalance_by_fix_day(df: DataFrame) -> DataFrame:
    """Rebalance by fix day, coalescing small days and splitting large ones, so no task writes a file for every day."""
    return df.hint("rebalance", FIX_DAY)


def write_output(df: DataFrame, output_dir: str, table_name: str) -> DataFrame:
    """Overwrite one table in `output_dir` and read it back. The rest of the folder is left untouched."""
    return write_with_metrics(df, output_dir, table_name)[0]


def write_with_metrics(
    df: DataFrame,
    output_dir: str,
    table_name: str,
    gathered: bool = False,
    **metric_exprs: Column,
) -> tuple[DataFrame, dict]:
    """Like `write_output`, but also return `row_count` and the given aggregates, observed during the write.

    Set `gathered` to skip rebalancing when the DataFrame is already partitioned by fix day.
    """
    path = f"{output_dir}/{table_name}"
    partition_columns = [FIX_DAY] if FIX_DAY in df.columns else []
    df = rebalance_by_fix_day(df) if partition_columns and not gathered else df
    df, observation = attach_observation(df, row_count=count("*"), **metric_exprs)
    with failing_as(f"write {path}"):
        df.write.mode("overwrite").partitionBy(*partition_columns).parquet(path)
    metrics = observation.get
    log.info("Wrote %d rows to %s", metrics["row_count"], path)
    return read_with_schema(df.sparkSession, path, df.schema), metrics
