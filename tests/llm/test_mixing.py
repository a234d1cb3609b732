from collections import Counter
from itertools import combinations, cycle, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit

from skytally.errors import JobError
from skytally.llm import queries, recipe
from skytally.llm.mixing import mix_sources
from skytally.llm.quotas import compute_capped_targets, solve_min_cost_flow
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import create_corpus_views

PATTERNS = [pattern for size in (1, 2, 3) for pattern in combinations("abc", size)]
SOURCED_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def reshared(sizes, weights, budget):
    """Compute reference targets by repeatedly capping sources at twice their size and redistributing the excess."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = budget - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(1, 5)), max_size=6),
    st.integers(0, 900),
)
def test_targets_are_capped_and_excess_is_redistributed(sources, budget):
    sizes, weights = (
        {str(name): source[field] for name, source in enumerate(sources)}
        for field in (0, 1)
    )
    assert compute_capped_targets(sizes, weights, budget, 2) == pytest.approx(
        reshared(sizes, weights, budget)
    )


@settings(deadline=None)
@given(
    st.dictionaries(st.sampled_from(PATTERNS), st.integers(0, 2), max_size=4),
    st.fixed_dictionaries(dict.fromkeys("abc", st.integers(0, 7))),
)
def test_solver_finds_min_cost_max_flow(supplies, quotas):
    def objective(flow):
        cost = sum(
            unit // supplies[pattern]
            for pattern in flow
            for unit in range(flow[pattern])
        )
        return sum(flow.values()), -cost

    def is_feasible(flow):
        return all(
            sum(
                amount
                for pattern, amount in flow.items()
                if set(pattern) <= set(subset)
            )
            <= sum(map(quotas.get, subset))
            for subset in PATTERNS
        )

    allocations = solve_min_cost_flow(supplies, quotas, max_epochs=3, steps=3)
    for source, allocation in allocations.items():
        assert allocation.total() <= quotas[source] and all(
            source in pattern for pattern in allocation
        )
    candidates = (
        dict(zip(supplies, amounts))
        for amounts in product(*(range(3 * size + 1) for size in supplies.values()))
    )
    assert objective(sum(allocations.values(), Counter())) == max(
        map(objective, filter(is_feasible, candidates))
    )


def test_overlapping_sources_meet_quotas_evenly_regardless_of_partitioning(
    spark, as_if_large, configure
):
    memberships = cycle(
        [
            ["web"],
            ["web"],
            ["news", "web", "news"],
            ["news"],
            ["books", "news"],
            ["spam"],
            [],
            None,
        ]
    )
    rows = [
        (doc_id, "text", sources, 1 + doc_id % 5)
        for doc_id, sources in zip(range(800), memberships)
    ]
    documents = spark.createDataFrame(
        rows, "doc_id long, text string, sources array<string>, tokens long"
    )
    weights = {"web": 6, "news": 3, "books": 1}

    def collect_draws(df, seed=0):
        mix = mix_sources(
            df, col("sources"), col("tokens"), weights, scale=0.8, seed=seed
        )
        return mix.with_draws().collect()

    actual = collect_draws(documents)
    sampled_by_source = Counter()
    sampled_by_pattern = Counter()
    supplies = Counter()
    for row in actual:
        assert set(row.drawn_for) <= set(row.sources or ()) and len(row.drawn_for) <= 2
        supplies[str(row.sources)] += row.tokens
        for source in row.drawn_for:
            sampled_by_source[source] += row.tokens
            sampled_by_pattern[str(row.sources)] += row.tokens
    assert dict(sampled_by_source) == pytest.approx(
        {source: 192 * weight for source, weight in weights.items()}, abs=10
    )
    assert [
        sampled_by_pattern[pattern] / supplies[pattern]
        for pattern in sampled_by_pattern
    ] == pytest.approx([1920 / 1500] * 4, abs=0.07)

    configure({"spark.sql.shuffle.partitions": "3"})
    assert (
        sorted(collect_draws(documents.repartition(5)))
        == sorted(actual)
        != sorted(collect_draws(documents, seed=1))
    )


def test_mixing_preserves_edge_case_rows_and_input_columns(spark):
    rows = [
        (1, "one two", "a"),
        (1, "one two", "a"),
        (2, None, "a"),
        (None, "x " * 50_000, "b"),
        (3, "", "blank"),
    ]
    rows += [(4, "no\tsource\x0bat all", None)]
    documents = spark.createDataFrame(rows, SOURCED_DOCUMENTS_SCHEMA).selectExpr(
        "*", "1 AS _pattern", "2 AS size", "3 AS _drawn_for"
    )
    mix = recipe.plan_word_mix(documents)
    assert collect_sorted_rows(mix.report) == [
        (None, 4, 8, 8),
        ("a", 4, 8, 8),
        ("b", 50_000, 74_996, 74_996),
        ("blank", 0, 0, 0),
    ]
    assert mix.rows().columns == documents.columns
    assert collect_sorted_rows(mix.rows(), "doc_id", "size") == [
        (None, 2),
        *[(1, 2)] * 4,
        *[(2, 2)] * 2,
        *[(4, 2)] * 2,
    ]

    with pytest.raises(JobError, match="more than 3 combinations"):
        mix_sources(documents, array("source"), lit(1), {}, max_patterns=3)


def test_empty_input_returns_empty_mix(spark):
    assert (
        recipe.plan_word_mix(spark.createDataFrame([], SOURCED_DOCUMENTS_SCHEMA))
        .rows()
        .collect()
        == []
    )


def test_each_sample_source_is_within_half_a_document_of_target(spark, sample_dir):
    texts = (
        create_corpus_views(sample_dir)
        .sql("SELECT doc_id, source, encode(text) FROM documents")
        .fetchall()
    )
    sizes = Counter()
    for _, source, text in texts:
        sizes[source] += len(text.split())
    targets = reshared(
        sizes, dict(zip(sorted(sizes), cycle((3, 1, 2)))), 1.5 * sizes.total()
    )

    actual = queries.source_mix(spark, sample_dir).collect()
    expected = [
        (doc_id, len(text.split()), sizes[source]) for doc_id, source, text in texts
    ]
    assert sorted(row[:3] for row in actual) == sorted(expected)
    for source, target in targets.items():
        source_rows = [row for row in actual if row.source == source]
        assert all(
            row.target == pytest.approx(target) and row.taken <= 2 * row.size
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )
