"""Helpers for the corpus tests: synthetic text and DuckDB views over the sample tables."""

import random
from pathlib import Path

import duckdb

from skytally.sources.tables import table_path
from tests.comparing import SPARK_TYPES, assert_same_rows

TABLES = ("documents", "labels", "embeddings", "pages", "conversations")
DOCUMENTS_SCHEMA = "doc_id long, text string"


def generate_words(count, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choice("bdfklmnprst") + rng.choice("aeiou") for _ in range(3))
        for _ in range(count)
    ]


def generate_text(vocabulary, length, seed):
    return " ".join(random.Random(seed).choices(vocabulary, k=length))


def create_corpus_views(data_dir):
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(table_path(data_dir, table))
        if path.exists():
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def assert_matches_sql(df, statement, data_dir):
    expected = create_corpus_views(data_dir).sql(statement)
    assert df.dtypes == [
        (column, SPARK_TYPES[str(dtype)])
        for column, dtype in zip(expected.columns, expected.types)
    ]
    rows = df.collect()
    assert rows
    assert_same_rows(rows, expected.fetchall())


def compute_component_ids(num_nodes, edges):
    """Return the lowest node ID in each node's connected component, using union-find."""
    parent = list(range(num_nodes))

    def find(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return [find(node) for node in range(num_nodes)]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
