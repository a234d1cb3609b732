"""Strict JSON parsing that detects malformed input instead of repairing it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    expr,
    from_json,
    get,
    isnull,
    lit,
    when,
    xxhash64,
)

from skytally.functions.columns import optimization_barrier

STANDARD_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_fault",
}

_CONVERSIONS = {
    "string": "CASE WHEN schema_of_variant({0}) IN ('STRING', 'BIGINT') THEN string({0}) END",
    "boolean": "CASE WHEN schema_of_variant({0}) = 'BOOLEAN' THEN boolean({0}) END",
    "int": "try_cast(string({0}) AS int)",
    "bigint": "try_cast(string({0}) AS bigint)",
    "double": "CASE WHEN abs(try_cast(string({0}) AS double)) < double('inf') THEN try_cast(string({0}) AS double) END",
    "array<int>": "from_json(nullif(to_json({0}), 'null'), 'array<int>')",
}


def parse_json_object(
    df: DataFrame, output_col: str, text: Column, fields_ddl: str
) -> DataFrame:
    """Parse `text` into a struct column, which is null unless it is one complete JSON object matching the schema.

    Spark's parser returns partial results for truncated values and ignores trailing content. To detect both, the
    text is parsed inside an array, between two sentinel objects containing its hash. The sentinels are the first
    and third elements only if the text is exactly one value.
    """
    text_hash = xxhash64("_text").cast("string")
    sentinel = concat(lit('{"_seal":"'), text_hash, lit('"}'))
    wrapped = concat(
        lit('{"items":['), sentinel, lit(","), "_text", lit(","), sentinel, lit("]}")
    )
    parsed = from_json(
        wrapped,
        f"items array<struct<{fields_ddl}, _seal string>>, _fault string",
        STANDARD_JSON,
    )
    header, payload, trailer = (get("_parsed.items", index) for index in range(3))
    is_valid = (
        isnull("_parsed._fault")
        & (header["_seal"] == text_hash)
        & (trailer["_seal"] == text_hash)
    )
    return (
        df.withColumn("_text", text)
        .withColumn("_parsed", optimization_barrier(parsed))
        .withColumn(
            output_col,
            optimization_barrier(when(is_valid, payload.dropFields("_seal"))),
        )
        .drop("_text", "_parsed")
    )


def cast_variant(variant_sql: str, data_type: str) -> Column:
    """Cast a JSON variant, given as a SQL expression, to `data_type`. Incompatible values become null.

    Strings are preserved, so an address like "7301e5" is never parsed as a number, and the only other values that
    cast to string are integers. Integer types accept in-range integers and doubles accept finite numbers, quoted
    or not. Booleans accept only true and false, and arrays accept only arrays.
    """
    return expr(_CONVERSIONS[data_type].format(variant_sql))


def variant_not_null_sql(variant_sql: str) -> str:
    """Return a SQL predicate that checks that a variant is neither SQL NULL nor JSON null."""
    return f"({variant_sql} IS NOT NULL AND NOT is_variant_null({variant_sql}))"
