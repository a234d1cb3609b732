"""Mix sources to target weights, where a document may belong to several sources.

Spark aggregates document sizes by membership pattern. A min-cost flow over those totals determines how much each
source samples from each pattern. A pattern's documents are sorted by a seeded hash, in the same order every epoch,
and its sources are allocated consecutive segments of that order. Only the segment boundaries are broadcast, so the
documents themselves are never shuffled.
"""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    lit,
    octet_length,
    sequence,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from skytally.errors import JobError
from skytally.functions.columns import make_struct
from skytally.llm.frames import (
    hash_range_bucket,
    stored,
    sanitize_text,
    unique_column_name,
)
from skytally.llm.quotas import (
    Pattern,
    Source,
    compute_capped_targets,
    solve_min_cost_flow,
    source_sizes,
)
from skytally.operators.reuse import prepare_lookup
from skytally.operators.running import with_preceding_sum

MAX_PATTERNS = 100_000
SEGMENT_SCHEMA = pa.schema(
    {
        "pattern": pa.string(),
        "source": pa.string(),
        "epoch": pa.int32(),
        "rest": pa.int64(),
    }
)
REPORT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "routed": pa.int64(),
    }
)


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. `report` has each source's `source_size`, `target` and allocated size (`routed`)."""

    documents: DataFrame
    report: DataFrame
    pattern: Column
    draw: Column
    stretch_ends: DataFrame
    epochs: int

    def with_draws(self, output_col: str = "drawn_for") -> DataFrame:
        """Add an array column of the sources each row is sampled for: one entry per use, empty if not sampled."""
        pattern_col, draw_col, boundaries_col = (
            unique_column_name(self.documents, name)
            for name in ("_pattern", "_draw", "_ends")
        )
        keyed_df = self.documents.withColumns(
            {pattern_col: self.pattern, draw_col: self.draw}
        )
        joined_df = keyed_df.join(
            self.stretch_ends.toDF(pattern_col, boundaries_col), pattern_col, "left"
        )

        def find_segment(epoch: Column) -> Column:
            position = make_struct(epoch=epoch, draw=draw_col)
            return get(
                F.filter(
                    boundaries_col,
                    lambda end: position
                    <= make_struct(epoch=end["epoch"], draw=end["draw"]),
                ),
                0,
            )

        segments = array_compact(
            transform(sequence(lit(0), lit(self.epochs - 1)), find_segment)
        )
        return joined_df.withColumn(output_col, segments["source"]).drop(
            pattern_col, draw_col, boundaries_col
        )

    def rows(self) -> DataFrame:
        """Return the mixed corpus, with each row unchanged and repeated once per time it is sampled."""
        sources_col = unique_column_name(self.documents, "_drawn_for")
        return (
            self.with_draws(sources_col)
            .withColumn(sources_col, explode(sources_col))
            .drop(sources_col)
        )


def mix_sources(
    documents: DataFrame,
    sources: Column,
    size: Column,
    weights: (
        Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]
    ),
    scale: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    max_patterns: int = MAX_PATTERNS,
) -> MixPlan:
    """Plan a mix of `scale` times the corpus size, using each pattern for at most `max_epochs` epochs.

    `sources` is the array of source names a row belongs to, and `size` is its token or word count. `weights` may be
    a callable, which receives the discovered sources sorted by code point with null last. Documents are never split,
    so a source's sample from a pattern differs from the plan by less than one document. The sampling order depends
    only on `seed`, `doc_id` and `text`, so rows that share these are sampled identically and results are
    deterministic under any partitioning.

    Null is treated as a regular source, and a null size as zero. A row is excluded if it has no source, if none of
    its sources has a weight, or if its pattern's total size is zero. Other columns pass through, and empty input
    produces an empty mix. The flow is solved on the driver, so more than `max_patterns` patterns raises `JobError`.
    """
    source_names = coalesce(sources.cast("array<string>"), array())
    pattern = to_json(array_sort(array_distinct(source_names)))
    sort_hash = xxhash64(lit(seed), "doc_id", sanitize_text("text"))
    doc_groups = documents.groupBy(pattern.alias("pattern"), sort_hash.alias("draw"))
    doc_groups = stored(
        doc_groups.agg(F.sum(greatest(size.cast("bigint"), lit(0))).alias("size"))
    )

    totals = doc_groups.groupBy("pattern").sum("size").limit(max_patterns + 1).collect()
    if len(totals) > max_patterns:
        raise JobError(
            f"Cannot mix more than {max_patterns} combinations of sources; group them or raise the limit."
        )
    supplies = {_parse_pattern(key): total for key, total in sorted(totals)}

    sizes = source_sizes(supplies)
    weights = weights(list(sizes)) if callable(weights) else weights
    targets = compute_capped_targets(
        sizes, weights, scale * sum(supplies.values()), max_epochs
    )
    allocations = solve_min_cost_flow(
        supplies,
        {source: round(target) for source, target in targets.items()},
        max_epochs,
    )

    spark = documents.sparkSession
    report = [
        (source, sizes[source], targets[source], allocations[source].total())
        for source in sizes
    ]
    segments = [
        (key, *segment)
        for key, total in totals
        for segment in _stretches(_parse_pattern(key), total, allocations)
    ]
    boundaries = _segment_boundaries(
        doc_groups, spark.createDataFrame(_table(segments, SEGMENT_SCHEMA))
    )
    epochs = max(math.ceil(max_epochs), 1)
    return MixPlan(
        documents,
        spark.createDataFrame(_table(report, REPORT_SCHEMA)),
        pattern,
        sort_hash,
        boundaries,
        epochs,
    )


def _parse_pattern(key: str) -> Pattern:
    return tuple(json.loads(key))


def _stretches(
    pattern: Pattern,
    pattern_size: int,
    allocations: Mapping[Source, Mapping[Pattern, int]],
) -> list[tuple]:
    """Return where each source's segment of the pattern ends, as (source, full epochs, remainder) tuples."""
    segments, end = [], 0
    for source in pattern:
        if amount := allocations[source].get(pattern):
            end += amount
            segments.append((source, *divmod(end, pattern_size)))
    return segments


def _segment_boundaries(doc_groups: DataFrame, segments: DataFrame) -> DataFrame:
    """Return the epoch and sort hash (`draw`) of each segment's last document, grouped by pattern.

    A document belongs to the segment that contains its midpoint.
    """
    offsets_df = with_preceding_sum(
        doc_groups.withColumn("block", hash_range_bucket(doc_groups, "draw")),
        "before",
        "size",
        "draw",
        ["pattern"],
    )
    last_draw = F.max(
        when(2 * col("before") + col("size") < 2 * col("rest"), col("draw"))
    )
    boundaries = (
        offsets_df.join(
            prepare_lookup(segments, 2 * octet_length("pattern")), "pattern"
        )
        .groupBy(*segments.columns)
        .agg(last_draw.alias("draw"))
        .groupBy("pattern")
        .agg(
            array_sort(collect_list(struct("epoch", "rest", "draw", "source"))).alias(
                "ends"
            )
        )
    )
    return prepare_lookup(
        boundaries, octet_length("pattern") + octet_length(to_json("ends"))
    )


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
