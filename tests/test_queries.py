"""Tests comparing each query's output with its reference SQL."""

import pytest

from lapledger.catalog import discover_queries, load_expected_sql
from tests.comparing import assert_same_rows, run_sql

QUERIES = discover_queries()
EXACT_QUERY_NAMES = [
    name for name, query in QUERIES.items() if load_expected_sql(query)
]


@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_realistic_data(spark, scalable_plans, data_dir, name):
    dataset_dir = str(data_dir / "sf0.01")
    assert_same_rows(
        QUERIES[name](spark, dataset_dir),
        run_sql(dataset_dir, load_expected_sql(QUERIES[name])),
    )


@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_edge_case_data(spark, like_a_cluster, tangled_dir, name):
    expected = run_sql(tangled_dir, load_expected_sql(QUERIES[name]))
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, tangled_dir), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    if name in EXACT_QUERY_NAMES:
        assert_same_rows(
            result_df, run_sql(empty_dir, load_expected_sql(QUERIES[name]))
        )
    else:
        assert result_df.collect() == []
