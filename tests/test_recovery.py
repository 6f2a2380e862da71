"""Tests that jobs return the same rows after shuffle output loss, as in an executor failure."""

import threading
from contextlib import contextmanager

import pytest

from tablevet.queries import keys, reports, spellings
from tests.brute.answers import answers_for
from tests.helpers import assert_df_matches_rows


@contextmanager
def losing_shuffle_output(spark, every_seconds):
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_output_periodically():
        while not stop_event.wait(every_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    fault_injector = threading.Thread(target=drop_shuffle_output_periodically)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


@pytest.mark.parametrize(
    "job", [reports.priority_issues, spellings.typo_clusters, keys.hierarchy_check]
)
def test_lost_shuffle_output_is_recomputed(spark, data_dir, job):
    expected = answers_for(data_dir).rows(job.__name__)
    with losing_shuffle_output(spark, every_seconds=1.5):
        assert_df_matches_rows(job(spark, data_dir), expected)
