"""Test jobs with amounts, scores, measures and timestamps at the limits of their data types."""

import statistics

import pytest

from buyerscope.catalog import JOBS
from buyerscope.plans import reports, sql
from tests import shops
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def extreme_shop(tmp_path_factory):
    return shops.extreme_shop(seed=3).save(tmp_path_factory.mktemp("extreme"))


@pytest.mark.parametrize(
    "name",
    [
        "order_facts_geo",
        "extended_profiles",
        "cohort_revenue",
        "top_city_metrics",
        "price_vs_freight",
        "repeat_by_price_band",
    ],
)
def test_job_matches_reference_sql(spark, extreme_shop, name):
    assert_matches_sql(
        JOBS[name](spark, extreme_shop), extreme_shop, sql.load_statement(name)
    )


def test_only_features_with_infinite_values_have_null_correlation(spark, extreme_shop):
    matrix = reports.review_drivers(spark, extreme_shop).filter(
        "feature_a = 'review_score'"
    )
    assert {row.feature_b for row in matrix.collect() if row.correlation is None} == {
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    }
