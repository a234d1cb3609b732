"""Parse feed responses: JSON bodies whose `states` array contains one positional state vector per aircraft."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    forall,
    isnotnull,
    posexplode,
    when,
)

from skytally.functions.epochs import epoch_second
from skytally.functions.json_values import cast_variant, parse_json_object
from skytally.operators.reuse import materialize
from skytally.operators.running import in_even_blocks, with_preceding_max
from skytally.operators.tasks import ensure_parallelism
from skytally.schemas import STATE_TYPES

POLL_INTERVAL_SECONDS = 90
OUTAGE_SECONDS = 1.5 * POLL_INTERVAL_SECONDS
MIN_HTTP_ERROR_STATUS = 400


def parse_state_vectors(responses: DataFrame) -> DataFrame:
    """Add `vectors`, an array of variant arrays. Null if the request failed or `states` is not an array of arrays."""
    body = when(col("http_status") < MIN_HTTP_ERROR_STATUS, col("body"))
    parsed = parse_json_object(responses, "_body", body, "states array<array<variant>>")
    valid_vectors = when(forall("_body.states", isnotnull), col("_body.states"))
    return parsed.withColumn("vectors", valid_vectors).drop("_body")


def decode_snapshots(responses: DataFrame) -> DataFrame:
    """Decode each state vector into a typed report (batch or streaming). Values that cannot be cast become null."""
    fields = [
        cast_variant(f"get(vector, {i})", dtype).alias(name)
        for i, (name, dtype) in enumerate(STATE_TYPES.items())
    ]
    return (
        parse_state_vectors(ensure_parallelism(responses))
        .select(
            "response_id",
            "polled_at",
            posexplode("vectors").alias("vector_pos", "vector"),
        )
        .select("response_id", "polled_at", "vector_pos", *fields)
    )


def find_outages(responses: DataFrame, max_gap: float = OUTAGE_SECONDS) -> DataFrame:
    """Find gaps longer than `max_gap` seconds between responses that contain at least one state vector."""
    per_second = materialize(
        parse_state_vectors(responses)
        .select(
            epoch_second("polled_at").alias("second"),
            array_size("vectors").alias("vectors"),
        )
        .groupBy("second")
        .agg(
            count("*").alias("responses"),
            (count_if(col("vectors") > 0) > 0).alias("productive"),
        )
    )
    success_time = when(col("productive"), col("second"))
    return (
        with_preceding_max(
            in_even_blocks(per_second, "second"),
            "gap_start",
            success_time,
            order="second",
        )
        .groupBy("gap_start")
        .agg(
            F.min(success_time).alias("gap_end"),
            F.sum(when(col("productive"), 0).otherwise(col("responses"))).alias(
                "failed_responses"
            ),
        )
        .selectExpr(
            "gap_start", "gap_end", "gap_end - gap_start AS gap_s", "failed_responses"
        )
        .filter(col("gap_s") > max_gap)
    )
