"""Test that operators with shuffles return the same rows when shuffle files are lost mid-query."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from threading import Event

import pytest
from py4j.protocol import Py4JJavaError

from salesmart.llm import queries
from tests.support import assert_same_rows, collect_sorted_rows


@contextmanager
def losing_shuffles(spark):
    """Simulate executor loss by unregistering the first map outputs of each new shuffle.

    Yields the set of affected shuffle IDs.
    """
    scala_context = spark.sparkContext._jsc.sc()
    tracker = scala_context.env().mapOutputTracker()
    baseline_id = scala_context.newShuffleId()
    affected_ids, stop_event = set(), Event()

    def drop_map_outputs():
        while not stop_event.wait(0.02):
            registered_ids = map(
                int, tracker.shuffleStatuses().keys().mkString(" ").split()
            )
            for shuffle_id in {
                shuffle_id for shuffle_id in registered_ids if shuffle_id > baseline_id
            } - affected_ids:
                # A shuffle may have been cleaned up since it was listed.
                with suppress(Py4JJavaError):
                    if tracker.getNumAvailableOutputs(shuffle_id):
                        tracker.unregisterAllMapAndMergeOutput(shuffle_id)
                        affected_ids.add(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_map_outputs)
        try:
            yield affected_ids
        finally:
            stop_event.set()
    future.result()


@pytest.mark.parametrize(
    "query",
    [
        queries.archive_pages,
        queries.main_texts,
        queries.near_duplicate_groups,
        queries.benchmark_contamination,
        queries.secret_findings,
        queries.toxicity_scores,
        queries.source_mix,
    ],
)
def test_results_are_unchanged_after_shuffle_file_loss(spark, sample, query):
    expected = collect_sorted_rows(query(spark, sample))
    with losing_shuffles(spark) as affected_ids:
        assert_same_rows(collect_sorted_rows(query(spark, sample)), expected)
    assert affected_ids
