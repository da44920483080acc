"""Tests that query results are unchanged after repeated shuffle output loss, simulating executor failure."""

import threading
from collections.abc import Iterator

import pytest

from lapledger.catalog import discover_queries, load_expected_sql
from tests.comparing import assert_same_rows, run_sql

# These queries assign row numbers or route rows by partition, so a recomputed stage could produce different output.
SENSITIVE_QUERY_NAMES = [
    "drain_backlog",
    "failure_streaks",
    "overlapping_uploads",
    "segment_networks",
    "segment_pairs",
]


@pytest.fixture
def lost_shuffles(spark) -> Iterator[list[int]]:
    """Unregister each new shuffle's output once, right after it completes, and yield the affected shuffle IDs."""
    sc = spark.sparkContext._jsc.sc()
    tracker = sc.env().mapOutputTracker()
    first_id = sc.newShuffleId()
    lost_ids = []
    stop_event = threading.Event()

    def drop_shuffle_outputs() -> None:
        while not stop_event.wait(0.002):
            latest_id = max(lost_ids, default=first_id)
            for shuffle_id in set(
                range(max(first_id, latest_id - 4), latest_id + 8)
            ) - set(lost_ids):
                if (
                    tracker.getNumAvailableOutputs(shuffle_id)
                    and tracker.findMissingPartitions(shuffle_id).get().isEmpty()
                ):
                    tracker.unregisterAllMapAndMergeOutput(shuffle_id)
                    lost_ids.append(shuffle_id)

    fault_injector = threading.Thread(target=drop_shuffle_outputs)
    fault_injector.start()
    yield lost_ids
    stop_event.set()
    fault_injector.join()


@pytest.mark.parametrize("name", SENSITIVE_QUERY_NAMES)
def test_results_are_unchanged_after_stage_recomputation(
    spark, like_a_cluster, tangled_dir, lost_shuffles, name
):
    query = discover_queries()[name]
    assert_same_rows(
        query(spark, tangled_dir), run_sql(tangled_dir, load_expected_sql(query))
    )
    assert lost_shuffles
