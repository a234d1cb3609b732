"""Verify that each query with a reference SQL definition returns the same columns and rows as that SQL."""

import pytest

from skytally import plain_sql
from skytally.registry import get_queries
from tests.building import features, write_tables
from tests.comparing import assert_matches_reference_sql

QUERIES = get_queries()
QUERIES_WITH_REFERENCE_SQL = [
    name for name in QUERIES if name in plain_sql.definitions()
]
MAIN_JOBS = (
    "message_ingest",
    "feed_to_metrics",
    "region_dashboard",
    "edition_traffic",
    "aircraft_status",
)


def mark_non_main_jobs_thorough(names):
    return [
        name if name in MAIN_JOBS else pytest.param(name, marks=pytest.mark.thorough)
        for name in names
    ]


@pytest.fixture(scope="module")
def quiet_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("quiet"), airspace_features=features())


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_matches_reference_sql_on_edge_cases(spark, awkward_dir, name):
    assert (
        assert_matches_reference_sql(
            QUERIES[name](spark, awkward_dir), name, awkward_dir
        )
        > 0
    )


@pytest.mark.parametrize(
    "name",
    ["message_ingest", "feed_to_metrics", "static_map_layers", "region_dashboard"],
)
def test_main_jobs_match_reference_sql_on_sample_tables(spark, sample_dir, name):
    assert (
        assert_matches_reference_sql(QUERIES[name](spark, sample_dir), name, sample_dir)
        > 0
    )


@pytest.mark.parametrize(
    "name", mark_non_main_jobs_thorough(QUERIES_WITH_REFERENCE_SQL)
)
def test_matches_reference_sql_with_large_data_plans(
    spark, awkward_dir, as_if_large, name
):
    assert (
        assert_matches_reference_sql(
            QUERIES[name](spark, awkward_dir), name, awkward_dir
        )
        > 0
    )


@pytest.mark.thorough
@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_matches_reference_sql_on_sample_tables(spark, sample_dir, name):
    assert (
        assert_matches_reference_sql(QUERIES[name](spark, sample_dir), name, sample_dir)
        > 0
    )


@pytest.mark.parametrize("name", mark_non_main_jobs_thorough(QUERIES))
def test_handles_empty_traffic_tables(spark, quiet_dir, name):
    result_df = QUERIES[name](spark, quiet_dir)
    if name in QUERIES_WITH_REFERENCE_SQL:
        assert_matches_reference_sql(result_df, name, quiet_dir)
    else:
        assert result_df.collect() == []
