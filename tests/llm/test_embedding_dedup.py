import numpy as np

from skytally.llm import queries, statements
from skytally.llm.embedding_dedup import INITIAL_BEAM_WIDTH, cluster_embeddings
from skytally.llm.small_world import NO_NODE, SmallWorld
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import assert_matches_sql, compute_component_ids

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_vectors_with_duplicates(seed, num_random, crowded=150, dimensions=32):
    """Generate random vectors, near and exact duplicates, a dense cluster straddling the threshold, and a chain."""
    rng = np.random.default_rng(seed)
    base = unit(rng.normal(size=(num_random, dimensions)))
    near_duplicates = base[:100] + 0.15 * unit(rng.normal(size=(100, dimensions)))
    dense_cluster = base[-1] + 0.14 * unit(rng.normal(size=(crowded, dimensions)))
    chain = [
        np.cos(angle) * base[-2] + np.sin(angle) * base[-3]
        for angle in np.arange(0.12, 1.5, 0.12)
    ]
    return rng.permutation(
        np.concatenate(
            [
                base,
                near_duplicates,
                dense_cluster,
                chain,
                [dense_cluster[0]] * 40,
                3 * near_duplicates[:5],
            ]
        )
    )


def create_embeddings_df(spark, vectors):
    return spark.createDataFrame(
        [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(vectors)],
        EMBEDDINGS_SCHEMA,
    )


def test_graph_search_has_high_recall_against_brute_force():
    rng = np.random.default_rng(0)
    vectors = unit(rng.normal(size=(2000, 16)))
    query_vectors = unit(rng.normal(size=(100, 16)))
    graph = SmallWorld.build(vectors)
    assert [len(layer) for layer in graph.layers] == [2000, 125, 7]
    for layer in graph.layers:
        adjacency = [
            [neighbour for neighbour in row if neighbour != NO_NODE]
            for row in layer.tolist()
        ]
        assert all(
            node not in row and len(set(row)) == len(row) > 0
            for node, row in enumerate(adjacency)
        )
    exact_neighbours = np.argsort(-query_vectors @ vectors.T, axis=1)[:, :10]
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(
                    exact_neighbours, graph.search(query_vectors, 32)
                )
            ]
        )
        > 0.95
    )


def assert_dedup_matches_brute_force(spark, vectors, vectors_per_shard):
    is_similar = unit(vectors) @ unit(vectors).T >= 0.98
    expected_ids = compute_component_ids(len(vectors), np.argwhere(is_similar))

    clusters = cluster_embeddings(
        create_embeddings_df(spark, vectors), vectors_per_shard=vectors_per_shard
    )
    _, degrees, cluster_ids, is_kept = map(
        np.array, zip(*collect_sorted_rows(clusters.members))
    )
    has_duplicates = is_similar.sum(axis=1) > 1
    assert (degrees <= is_similar.sum(axis=1) - 1).all() and degrees.sum() % 2 == 0
    assert (degrees == is_similar.sum(axis=1) - 1)[has_duplicates].mean() > 0.99 and (
        cluster_ids == expected_ids
    )[has_duplicates].mean() > 0.99
    assert (is_kept == (cluster_ids == np.arange(len(vectors)))).all()

    beam_widths, recalls = zip(*clusters.audits.collect())
    assert min(recalls) >= 0.99 and None not in beam_widths
    return beam_widths


def test_searches_all_shard_pairs(spark, as_if_large):
    assert (
        len(
            assert_dedup_matches_brute_force(
                spark, generate_vectors_with_duplicates(1, 600), vectors_per_shard=300
            )
        )
        == 9
    )


def test_beam_width_increases_for_dense_clusters(spark):
    (beam_width,) = assert_dedup_matches_brute_force(
        spark,
        generate_vectors_with_duplicates(1, 1500, crowded=1000, dimensions=64),
        vectors_per_shard=5000,
    )
    assert beam_width > INITIAL_BEAM_WIDTH


def test_does_not_cluster_invalid_vectors_or_across_labels(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, None, 1.0],
    ]
    rows = [
        (100 + index, vector, 1) for index, vector in enumerate(invalid_vectors * 2)
    ]
    rows += [
        (1, [1.0, 1.0], 1),
        (1, [1.0, 1.0], 1),
        (2, [1e200, 1e200], 1),
        (None, [1e-200, 1.1e-200], 1),
    ]
    rows += [
        (3, [1.0, 1.0], 2),
        (4, [1.0, 1.0], None),
        (5, [1.0, 1.0], None),
        (6, [1.0, 1.0, 0.0], 1),
    ]
    rows += [(7, [-1.0, -1.0], 1), (8, [2.0], 3), (9, [5.0], 3)]
    df = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA).selectExpr(
        "*", "1 AS node", "2 AS vector", "3 AS kept"
    )
    clustered = [
        (None, 3, 1, False),
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
    ]
    clustered += [(8, 1, 8, True), (9, 1, 8, False)]
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (3, 4, 5, 6, 7, *range(100, 114))
    ]
    assert collect_sorted_rows(cluster_embeddings(df).members) == clustered[
        :1
    ] + sorted(clustered[1:] + singletons)


def test_empty_input_returns_no_rows(spark):
    assert (
        cluster_embeddings(
            spark.createDataFrame([], EMBEDDINGS_SCHEMA)
        ).members.collect()
        == []
    )


def test_embedding_duplicates_matches_reference_sql(spark, tmp_path):
    columns = ("vec_id", "CAST(embedding AS array<float>)", "int(vec_id % 2) AS label")
    create_embeddings_df(spark, generate_vectors_with_duplicates(2, 200)).selectExpr(
        *columns
    ).write.parquet(str(tmp_path / "embeddings.parquet"))
    result = queries.embedding_duplicates(spark, str(tmp_path))
    assert_matches_sql(result, statements.EMBEDDING_DUPLICATES, tmp_path)
