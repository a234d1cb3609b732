"""Allow or block URLs by host and path rules, using a sort-merge range join.

A key is a host with its labels reversed, followed by a path: `org.example#/es/`. The keys prefixed by a rule's key
form an interval, and any two such intervals are disjoint or nested. A URL has one key for its host and one for each
parent domain. Rules and keys are range-partitioned and sorted together, then scanned with a stack of open rules
whose top is the innermost match. Neither side is broadcast, so the rules table can be as large as the URL table.
"""

import math
import string
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    least,
    length,
    lit,
    pmod,
    regexp_extract,
    reverse,
    sequence,
    split,
    struct,
    substring,
    translate,
    xxhash64,
)

from skytally.functions.columns import ColumnOrName, make_struct
from skytally.llm.frames import (
    salted_lookup_join,
    stored,
    materialize_with_metrics,
    sanitize_text,
)
from skytally.operators.tasks import register_pickle_by_value, get_shuffle_partitions

register_pickle_by_value(__name__)

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# SEPARATOR cannot occur in a host or path, and the PAST_ALL upper-bound byte cannot occur in UTF-8 text.
SEPARATOR, PAST_ALL = "#", b"\xff"
SAMPLES_PER_RANGE = 32
SAMPLE_BYTES = 512
LOCATION_TYPE = "struct<host: string, path: string>"
MATCH_TYPE = "struct<length: int, host_length: int, rule: string, verdict: string>"


def extract_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is no `://`."""
    return _ascii_lower(regexp_extract(sanitize_text(url), HOST_AND_PATH_PATTERN, 1))


def extract_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return regexp_extract(sanitize_text(url), HOST_AND_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add or replace the columns `host`, `path`, `rule` and `verdict` on rows with a `page_id` and `url`.

    A rule (`host`, `path`, `verdict`) matches its host and all subdomains when its path is a prefix of the URL's.
    The longest combined host and path wins; ties go to the longer host, then to `block` over `allow`. Unmatched
    rows get a null rule and the `default` verdict. A null URL has an empty host and path. Duplicate rows are
    preserved, and each distinct host and path is evaluated once. A rule with a null path covers its whole host.
    Rules with no host or any other verdict are ignored. Either table may be empty.
    """
    parsed_pages = pages.drop("rule", "verdict").withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    )
    intervals, rule_metrics = materialize_with_metrics(
        _build_rule_intervals(rules), count=count("*"), depth=F.max("depth")
    )
    lookup_keys, key_metrics = materialize_with_metrics(
        _build_lookup_keys(parsed_pages, rule_metrics["depth"] or 1), count=count("*")
    )

    partitioner = _build_range_partitioner(
        intervals.select("key").union(lookup_keys.select("key")),
        rule_metrics["count"] + key_metrics["count"],
    )
    overlapping_ranges = sequence(
        partitioner("key"), partitioner(concat("key", lit(PAST_ALL)))
    )
    keys_and_rules = lookup_keys.withColumn("range", partitioner("key")).unionByName(
        intervals.drop("depth").withColumn("range", explode(overlapping_ranges)),
        allowMissingColumns=True,
    )
    sorted_rows = keys_and_rules.repartitionById(
        get_shuffle_partitions(pages), "range"
    ).sortWithinPartitions("key")
    matches = sorted_rows.drop("range").mapInArrow(
        _match_innermost_rules, f"place {LOCATION_TYPE}, fit {MATCH_TYPE}"
    )

    best_matches = (
        matches.groupBy("place")
        .agg(F.max("fit").alias("fit"))
        .select("place.*", "fit.rule", "fit.verdict")
    )
    joined = salted_lookup_join(
        parsed_pages, stored(best_matches), ["host", "path"], "page_id", "left"
    )
    return joined.withColumn("verdict", coalesce("verdict", lit(default)))


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Return each distinct valid rule's `key`, host label count (`depth`) and precedence struct (`fit`)."""
    cleaned_rules = rules.select(
        _ascii_lower(sanitize_text("host")).alias("host"),
        sanitize_text("path").alias("path"),
        "verdict",
    )
    rule_name = concat("host", "path")
    valid_rules = cleaned_rules.filter(
        (col("host") != "")
        & ~rule_name.contains(SEPARATOR)
        & col("verdict").isin("allow", "block")
    )
    precedence = make_struct(
        length=length(rule_name),
        host_length=length("host"),
        rule=rule_name,
        verdict=F.max("verdict"),
    )
    return (
        valid_rules.groupBy("host", "path")
        .agg(precedence.alias("fit"))
        .select(
            _key(_reversed_host_labels(), "path").alias("key"),
            array_size(_reversed_host_labels()).alias("depth"),
            "fit",
        )
    )


def _build_lookup_keys(parsed_pages: DataFrame, max_rule_depth: int) -> DataFrame:
    """Build join keys for each distinct host and path. Appending the full host lets hot keys span partitions."""
    depths = sequence(
        lit(1), least(array_size(_reversed_host_labels()), lit(max_rule_depth))
    )
    domains = (
        parsed_pages.select("host", "path")
        .distinct()
        .withColumn("depth", explode(depths))
    )
    key = _key(F.slice(_reversed_host_labels(), 1, col("depth")), "path", "host")
    return domains.select(key.alias("key"), struct("host", "path").alias("place"))


def _build_range_partitioner(
    keys: DataFrame, num_keys: int
) -> Callable[[ColumnOrName], Column]:
    """Return a UDF mapping keys to range partitions. The bounded sample affects only balance, not the join result."""
    num_partitions = get_shuffle_partitions(keys)
    stride = max(math.ceil(num_keys / (num_partitions * SAMPLES_PER_RANGE)), 1)
    sampled_keys = keys.filter(pmod(xxhash64("key"), lit(stride)) == 0).select(
        substring("key", 1, SAMPLE_BYTES)
    )
    sample = sorted(bytes(key) for (key,) in sampled_keys.collect())
    boundaries = [
        sample[len(sample) * i // num_partitions]
        for i in range(1, num_partitions)
        if sample
    ]

    def get_partition_ids(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(boundaries, key) for key in keys.to_pylist()], pa.int32()
        )

    return arrow_udf(get_partition_ids, "int")


def _match_innermost_rules(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Match each key in a sorted partition to its longest-prefix rule. Stack depth is bounded by key length."""
    open_rules: list[tuple[bytes, dict]] = []
    for batch in batches:
        matches = []
        for key, rule in zip(batch["key"].to_pylist(), batch["fit"].to_pylist()):
            while open_rules and not key.startswith(open_rules[-1][0]):
                open_rules.pop()
            matches.append(open_rules[-1][1] if open_rules and rule is None else None)
            if rule is not None:
                open_rules.append((key, rule))
        match_array = pa.array(matches, batch["fit"].type)
        yield pa.record_batch({"place": batch["place"], "fit": match_array}).filter(
            match_array.is_valid()
        )


def _reversed_host_labels() -> Column:
    return reverse(split("host", r"\."))


def _key(labels: Column, *parts: str) -> Column:
    return concat_ws(SEPARATOR, array_join(labels, "."), *parts).cast("binary")


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
