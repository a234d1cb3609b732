import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from skytally.llm import queries, simhash
from skytally.llm.frames import stored
from skytally.llm.simhash import (
    drop_near_copies,
    fingerprint,
    build_fingerprint_edges,
    simhash_components,
)
from skytally.operators.components import connected_components
from skytally.operators.reuse import BROADCAST_LIMIT_SETTING
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    create_corpus_views,
    generate_words,
    get_physical_plan,
    generate_text,
    compute_component_ids,
)


def compute_reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def compute_reference_components(fingerprints, max_distance=3):
    pairs = combinations(range(len(fingerprints)), 2)
    edges = (
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return compute_component_ids(len(fingerprints), edges)


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "ONE two",
        "a b c d",
        "Ä b\xa0c\x1cd \x0b e\x0cf",
        "a b a b a b a",
    ]
    texts += [
        generate_text(generate_words(50, 0), length, 0)
        for length in (65_538, 65_539, 140_000)
    ]
    actual = (
        spark.createDataFrame([(text,) for text in texts], "text string")
        .select(fingerprint("text"))
        .collect()
    )
    assert [value % 2**64 for (value,) in actual] == [
        compute_reference_simhash(text) for text in texts
    ]


@pytest.mark.parametrize("max_distance", [3, 5])
def test_spanning_forest_matches_all_pairs_components_with_skewed_buckets(
    spark, as_if_large, max_distance
):
    rng = random.Random(max_distance)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(40))]
    for _ in range(500):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        )
    fingerprints = sorted(
        {*fingerprints, *(7 << 32 | rng.getrandbits(18) for _ in range(300))}
    )
    fingerprints_df = spark.createDataFrame(
        [(value - (value >> 63 << 64),) for value in fingerprints], "fingerprint long"
    )

    edges = build_fingerprint_edges(
        fingerprints_df, max_distance, per_block=50
    ).collect()
    indexed_edges = [
        (fingerprints.index(a % 2**64), fingerprints.index(b % 2**64)) for a, b in edges
    ]
    assert compute_component_ids(
        len(fingerprints), indexed_edges
    ) == compute_reference_components(fingerprints, max_distance)


def test_deduplication_keeps_one_row_per_component_and_shuffles_text_once(
    spark, as_if_large
):
    long_text, other_text = (
        generate_text(generate_words(500, 0), 4000, seed) for seed in (1, 2)
    )
    rows = [
        (5, long_text),
        (3, long_text.upper()),
        (None, long_text + " more"),
        (7, other_text),
        (7, other_text),
    ]
    rows += [
        (7, "another text"),
        (9, None),
        (8, " "),
        (None, "only without an id"),
        (None, "only without an id"),
    ]
    documents = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "map(1, 2) AS _identity", "1 AS fingerprint"
    )

    deduplicated = drop_near_copies(documents)
    assert deduplicated.columns == documents.columns
    assert (
        get_physical_plan(deduplicated)
        .partition("Scan ExistingRDD")[0]
        .count("- Exchange")
        == 1
    )
    assert {row[:2] for row in deduplicated.collect()} == {
        rows[i] for i in (1, 3, 5, 7, 8)
    } and deduplicated.count() == 5
    expected = [
        (None, None),
        (None, None),
        (None, 3),
        (3, 3),
        (5, 3),
        (7, 7),
        (7, 7),
        (7, 7),
        (8, 8),
        (9, 8),
    ]
    assert (
        collect_sorted_rows(simhash_components(documents), "doc_id", "component_id")
        == expected
    )


@pytest.fixture
def plans_run_by(spark, configure, monkeypatch):
    """Return a helper that captures an operator's physical plans on a small corpus with auto-broadcast enabled."""
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": "10m", BROADCAST_LIMIT_SETTING: "0"}
    )
    words = generate_words(500, 0)
    rows = [
        (doc_id, f"{generate_text(words, 400, doc_id % 5)} {words[doc_id]}")
        for doc_id in range(30)
    ]

    def capture_plans(operator):
        plans = []
        monkeypatch.setattr(
            simhash,
            "stored",
            lambda df: plans.append(get_physical_plan(df)) or stored(df),
        )
        monkeypatch.setattr(
            simhash,
            "connected_components",
            lambda edges: plans.append(get_physical_plan(edges))
            or connected_components(edges),
        )
        result = operator(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
        assert result.collect()
        return "\n".join([*plans, get_physical_plan(result)])

    return capture_plans


def test_deduplication_does_not_broadcast_corpus_sized_tables(plans_run_by):
    plans = plans_run_by(drop_near_copies)
    assert "SortMergeJoin" in plans and plans.count("BroadcastExchange") == 0


def test_simhash_components_does_not_broadcast_corpus_sized_tables(plans_run_by):
    plans = plans_run_by(simhash_components)
    assert "SortMergeJoin" in plans and plans.count("BroadcastExchange") == 0


def test_empty_input_returns_no_rows(spark):
    assert (
        simhash_components(spark.createDataFrame([], DOCUMENTS_SCHEMA)).collect() == []
    )


def test_sample_document_components_match_brute_force(spark, sample_dir):
    ids, texts = zip(
        *create_corpus_views(sample_dir)
        .sql("SELECT doc_id, text FROM documents ORDER BY 1")
        .fetchall()
    )
    fingerprints = [compute_reference_simhash(text) for text in texts]
    expected = [
        (doc_id, f"{value:016x}", ids[root])
        for doc_id, value, root in zip(
            ids, fingerprints, compute_reference_components(fingerprints)
        )
    ]
    assert (
        collect_sorted_rows(queries.simhash_duplicates(spark, sample_dir)) == expected
    )
