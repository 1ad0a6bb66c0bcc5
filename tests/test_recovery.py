"""Test that jobs return the same rows when shuffle output is lost, as on executor failure."""

import threading
from contextlib import contextmanager

import pytest

from buyerscope.operators import wide
from buyerscope.plans import clustering, sql
from buyerscope.session import temporary_settings
from buyerscope.sources.tables import Marketplace
from tests.support import assert_matches_sql

# Spark aborts a stage after four consecutive failed attempts.
LOSSES = 3
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@contextmanager
def losing_shuffles(spark, every_seconds):
    """Unregister all shuffle output up to ``LOSSES`` times, forcing Spark to recompute it."""
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_outputs():
        for _ in range(LOSSES):
            if not stop_event.wait(every_seconds):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    fault_injector = threading.Thread(target=drop_shuffle_outputs)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


def sliced_order_facts(spark, folder):
    return wide.all_fact_rows(Marketplace(spark, folder), rows_per_slice=2)


# These are the jobs whose computation uses a row's partition or position.
@pytest.mark.parametrize(
    "name, job",
    [
        ("client_profiles", clustering.client_profiles),
        ("order_facts", sliced_order_facts),
    ],
)
def test_results_are_unchanged_after_shuffle_loss(spark, messy_shop, name, job):
    with temporary_settings(spark, NO_COALESCE_SETTINGS), losing_shuffles(
        spark, every_seconds=0.9
    ):
        assert_matches_sql(job(spark, messy_shop), messy_shop, sql.load_statement(name))
