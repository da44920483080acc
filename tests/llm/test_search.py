import numpy as np
import pytest

from lapledger.llm import queries
from lapledger.llm.ball_tree import NO_SCORE, BallTree
from lapledger.llm.search import quantize, top_inner_products
from tests.builders import make_dataframe
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import run_library_sql, with_clashes


def search(spark, vectors, query_vectors, k, **options) -> list[tuple]:
    input_dfs = [
        make_dataframe(spark, f"{id_col} long, vector array<long>", rows)
        for id_col, rows in [("vec_id", vectors), ("query_id", query_vectors)]
    ]
    return collect_sorted_rows(
        top_inner_products(*map(with_clashes, input_dfs), k, **options)
    )


def reference_search(vectors, query_vectors, k) -> list[tuple]:
    results = []
    for query_id, query in query_vectors:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return results


@pytest.mark.parametrize(
    "spread", [2, 10**9], ids=["many ties", "beyond a double's precision"]
)
def test_sharded_search_matches_brute_force(spark, spread):
    points = np.random.default_rng(0).integers(-spread, spread + 1, (600, 4)).tolist()
    vectors = list(
        enumerate([*points, *[points[0]] * 300, [0] * 4, [], [spread]], -100)
    )
    query_vectors = vectors[::30] + vectors[-2:]
    options = {
        "exclude_self": True,
        "shard_values": 3_000,
        "block_queries": 12,
        "leaf_size": 4,
    }
    assert search(spark, vectors, query_vectors, 5, **options) == reference_search(
        vectors, query_vectors, 5
    )


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    vectors = [
        (1, [1, 2]),
        (1, [1, 2]),
        (1, [9, 9]),
        (2, [-3, 0]),
        (3, None),
        (4, [1, None]),
        (None, [5, 5]),
    ]
    assert search(spark, vectors, [(1, [1, 1, 7]), (3, None), (None, [1, 1])], 5) == [
        (1, 1, 1, 3),
        (1, 2, 2, -3),
    ]


def test_large_components_cancel_exactly_or_saturate_on_overflow():
    tree = BallTree(
        np.arange(3),
        np.array([[2**62, 1 - 2**62], [2**62, 0], [-(2**62), 0]]),
        leaf_size=1,
    )
    assert tree.search(np.array([[9, 9]]), np.full(1, NO_SCORE), 3).scores.tolist() == [
        [2**63 - 1, 9, 1 - 2**63]
    ]


def test_empty_vectors_or_queries_return_no_rows(spark):
    assert search(spark, [], [(1, [1])], 5) == search(spark, [(1, [1])], [], 5) == []


def test_quantize_rounds_down_and_nulls_non_finite_or_out_of_range_values(spark):
    values = [0.999, -0.001, None, float("nan"), float("-inf"), 1e30]
    df = make_dataframe(spark, "embedding array<float>", [(values,)])
    assert df.select(quantize("embedding", 256)).first()[0] == [
        255,
        -1,
        None,
        None,
        None,
        None,
    ]


def test_bounds_prune_most_vectors_and_shared_threshold_prunes_more():
    rng = np.random.default_rng(0)
    points = rng.integers(-1_000, 1_000, (40, 8)).repeat(200, axis=0) + rng.integers(
        -9, 9, (8_000, 8)
    )
    tree = BallTree(np.arange(8_000), points, 32)
    query_vectors = points[::400]
    baseline = tree.search(query_vectors, np.full(20, NO_SCORE), 5)
    with_threshold = tree.search(query_vectors, baseline.scores[:, -1], 5)
    assert np.array_equal(with_threshold.ids, baseline.ids)
    assert with_threshold.pairs_scored < baseline.pairs_scored < 20 * 8_000 / 3


def test_prunes_duplicate_vectors():
    top_k = BallTree(np.arange(8_000), np.full((8_000, 4), 7), 32).search(
        np.ones((1, 4), int), np.full(1, NO_SCORE), 5
    )
    assert top_k.ids.tolist() == [[0, 1, 2, 3, 4]] and top_k.pairs_scored <= 32


def test_nearest_embeddings_matches_reference_sql(spark, data_dir):
    dataset_dir = data_dir / "sf0.1"
    expected = run_library_sql(dataset_dir, "nearest_embeddings", "embeddings")
    assert_same_rows(queries.nearest_embeddings(spark, str(dataset_dir)), expected)
