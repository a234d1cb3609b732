"""Encode and validate topic messages: one JSON object per report, keyed by aircraft."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    inline_outer,
    isnull,
    lit,
    pmod,
    schema_of_variant,
    struct,
    to_json,
    try_validate_utf8,
    when,
)

from skytally import schemas
from skytally.functions.columns import make_struct
from skytally.functions.epochs import utc_timestamp
from skytally.functions.json_values import (
    cast_variant,
    variant_not_null_sql,
    parse_json_object,
)
from skytally.operators.running import in_quantile_blocks, with_preceding_sum
from skytally.operators.tasks import ensure_parallelism
from skytally.schemas import (
    MESSAGE_POSITION,
    REPORT_KEY,
    REQUIRED_COLUMNS,
    STATE_COLUMNS,
    STATE_TYPES,
)
from skytally.sources.keyed_table import TableLayout, day_of_timestamp

KEY_PREFIX = "ICAO_"
TOPIC_PARTITIONS = 3
TEXT_COLUMNS = tuple(name for name, dtype in STATE_TYPES.items() if dtype == "string")

# Rejected messages with their raw bytes. Redeliveries share the same key, so they are deduplicated.
QUARANTINE = TableLayout(
    columns=f"{schemas.MESSAGES}, reason string, field_name string",
    key=(*MESSAGE_POSITION, "msg_value"),
    day_rule=day_of_timestamp("msg_time"),
    day_column="published_day",
)


def encode_messages(
    reports: DataFrame,
    offset_col: str,
    published_at: Column,
    suboffset_col: str | None = None,
    num_partitions: int = TOPIC_PARTITIONS,
) -> DataFrame:
    """Encode each report (batch or streaming) as a message, with offsets from `offset_col` and `suboffset_col`.

    Offsets come from the data rather than a counter, so a replay publishes identical messages.
    """
    key = concat(lit(KEY_PREFIX), "icao24").cast("binary")
    value = to_json(struct(*STATE_COLUMNS), {"ignoreNullFields": "false"}).cast(
        "binary"
    )
    return reports.select(
        col(offset_col).alias("msg_offset"),
        (col(suboffset_col) if suboffset_col else lit(None))
        .cast("int")
        .alias("msg_suboffset"),
        published_at.alias("msg_time"),
        key.alias("msg_key"),
        value.alias("msg_value"),
        pmod(F.hash(key), lit(num_partitions)).alias("msg_partition"),
    )


def log_to_messages(report_log: DataFrame) -> DataFrame:
    """Encode the report log as messages, using `ingest_seq` as the offset."""
    return encode_messages(
        ensure_parallelism(report_log),
        "ingest_seq",
        published_at=utc_timestamp("last_contact"),
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Parse the state columns and add `reason` and `field_name`, both of which are null for valid messages.

    `reason` is the first failed check: `malformed` (not a single UTF-8 JSON object), `bad_type` (a value does not
    match its column type) or `missing_required`. `field_name` is the first column that fails that check.
    """
    typed, raw = col("_typed"), col("_written")
    converted = make_struct(
        **{
            name: cast_variant(f"_written.{name}", dtype)
            for name, dtype in STATE_TYPES.items()
        }
    )
    string_fields = {
        name: cast_variant(f"_typed.{name}", "string") for name in TEXT_COLUMNS
    }
    parsed = make_struct(
        **{name: f"_typed.{name}" for name in STATE_COLUMNS} | string_fields
    )
    is_object = typed.isNotNull() | raw.isNotNull()
    bad_type_field = _first_invalid_field(
        {
            name: f"{name} IS NULL AND {variant_not_null_sql(f'_written.{name}')}"
            for name in STATE_COLUMNS
        }
    )
    missing_field = _first_invalid_field(
        {name: f"{name} IS NULL" for name in REQUIRED_COLUMNS}
    )
    reason = (
        when(~is_object, "malformed")
        .when(bad_type_field.isNotNull(), "bad_type")
        .when(missing_field.isNotNull(), "missing_required")
    )
    return (
        _parse_values(ensure_parallelism(messages))
        .select(
            "*", inline_outer(array(when(raw.isNull(), parsed).otherwise(converted)))
        )
        .withColumns(
            {
                "reason": reason,
                "field_name": when(is_object, coalesce(bad_type_field, missing_field)),
            }
        )
        .drop("_typed", "_written")
    )


def accepted(validated: DataFrame) -> DataFrame:
    return validated.filter("reason IS NULL").drop(
        "msg_key", "msg_value", "reason", "field_name"
    )


def rejected(validated: DataFrame) -> DataFrame:
    """Return invalid messages as quarantine table rows, deduplicating redeliveries."""
    return validated.filter("reason IS NOT NULL").drop(*STATE_COLUMNS).distinct()


def count_message_outcomes(validated: DataFrame) -> DataFrame:
    """Count deliveries, distinct messages (accepted and rejected), report keys and replacements per topic partition."""
    is_accepted = col("is_accepted")
    messages = validated.groupBy(
        *MESSAGE_POSITION, *REPORT_KEY, isnull("reason").alias("is_accepted")
    ).count()
    return (
        messages.groupBy("msg_partition")
        .agg(
            F.sum("count").alias("deliveries"),
            count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            count_if(is_accepted).alias("accepted"),
            count_if(~is_accepted).alias("rejected"),
            count_distinct(when(is_accepted, col("icao24")), "last_contact").alias(
                "report_keys"
            ),
        )
        .withColumn("replaced", col("accepted") - col("report_keys"))
    )


def add_key_sequence(messages: DataFrame) -> DataFrame:
    """Add `key_seq`, the 1-based row number per message key. Requires keyed messages with unique offsets."""
    bucketed = in_quantile_blocks(messages, "msg_offset")
    numbered = with_preceding_sum(
        bucketed, "key_seq", lit(1), order="msg_offset", group=["msg_key"]
    )
    return numbered.withColumn("key_seq", col("key_seq") + 1)


def _parse_values(messages: DataFrame) -> DataFrame:
    """Parse `msg_value` into `_typed`, and reparse the few that do not fit the schema into `_written` as variants.

    String fields in `_typed` are also variants, because Spark would otherwise coerce any JSON value to a string.
    """
    json_text = try_validate_utf8(col("msg_value").cast("string"))
    max_abs = greatest(
        *(
            F.abs(f"_typed.{name}")
            for name, dtype in STATE_TYPES.items()
            if dtype == "double"
        )
    )
    has_non_string = greatest(
        *(
            ~schema_of_variant(f"_typed.{name}").isin("STRING", "VOID")
            for name in TEXT_COLUMNS
        )
    )
    needs_reparse = isnull("_typed") | (max_abs == math.inf) | has_non_string
    typed_schema = ", ".join(
        f"{name} {'variant' if name in TEXT_COLUMNS else dtype}"
        for name, dtype in STATE_TYPES.items()
    )
    variant_schema = ", ".join(f"{name} variant" for name in STATE_COLUMNS)
    typed = parse_json_object(messages, "_typed", json_text, typed_schema)
    return parse_json_object(
        typed, "_written", when(needs_reparse, json_text), variant_schema
    )


def _first_invalid_field(error_conditions: Mapping[str, str]) -> Column:
    branches = " ".join(
        f"WHEN {condition} THEN '{name}'"
        for name, condition in error_conditions.items()
    )
    return expr(f"CASE {branches} END")
