"""Tests that jobs return the same results from materialized clean facts and source tables."""

import shutil

import pytest

from buyerscope.catalog import JOBS
from buyerscope.plans import reports, sql, wide_tables
from buyerscope.sources.files import FINISHED_MARKER
from buyerscope.sources.tables import InputError
from tests.support import assert_matches_sql, get_final_plan


@pytest.fixture(scope="module")
def stored(spark, messy_shop, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("stored")
    wide_tables.clean_order_facts(spark, messy_shop, str(output_dir))
    return str(output_dir / "clean_order_facts")


@pytest.mark.parametrize(
    "name",
    [
        "rfm_labels",
        "cohort_retention_by_state",
        "client_profiles",
        "review_drivers",
        "top_categories_in_city",
    ],
)
def test_job_on_stored_facts_matches_reference_sql(spark, messy_shop, stored, name):
    assert_matches_sql(JOBS[name](spark, stored), messy_shop, sql.load_statement(name))


def test_report_avoids_joins_and_prunes_columns(spark, stored):
    plan = get_final_plan(reports.orders_by_hour(spark, stored))
    assert "Join" not in plan
    assert (
        "ReadSchema: struct<order_id:string,order_purchase_timestamp:timestamp_ntz>"
        in plan
    )


def test_partially_written_facts_are_rejected(spark, stored, tmp_path):
    incomplete_dir = shutil.copytree(
        stored, tmp_path / "copy", ignore=lambda *_: [FINISHED_MARKER]
    )
    with pytest.raises(InputError, match="not written to their end"):
        reports.orders_by_hour(spark, str(incomplete_dir))
