"""Test that the code paths for short and long purchase histories give the same recommendations."""

import pytest

from buyerscope.operators import recommendations
from buyerscope.plans import sql
from buyerscope.sources.tables import Marketplace
from tests.shops import Shop
from tests.support import assert_matches_sql


@pytest.mark.parametrize("few_products", [0, 2])
def test_recommendations_do_not_depend_on_code_path(
    spark, messy_shop, monkeypatch, few_products
):
    monkeypatch.setattr(recommendations, "_FEW_PRODUCTS", few_products)
    actual = recommendations.recommend_products(Marketplace(spark, messy_shop), 5)
    assert_matches_sql(
        actual, messy_shop, sql.load_statement("product_recommendations")
    )


def test_only_long_histories_are_expanded_into_ranks(spark, tmp_path, monkeypatch):
    shop = Shop()
    for person_id, products in {"large": range(40), "small": (0, 40)}.items():
        for product in products:
            shop.order(person_id)
            shop.rows["order_items"][-1]["product_id"] = f"p{product:02}"
    for product in range(41):
        shop.add("products", product_id=f"p{product:02}")
    original_expand = recommendations._wanted_places
    expanded_ids = []

    def spy_expand(persons_df, *args):
        expanded_ids.extend(row.customer_unique_id for row in persons_df.collect())
        return original_expand(persons_df, *args)

    monkeypatch.setattr(recommendations, "_wanted_places", spy_expand)
    actual = recommendations.recommend_products(
        Marketplace(spark, shop.save(tmp_path)), 2
    )
    expected = [
        ("large", 1, "p40", 1, 1),
        ("small", 1, "p01", 1, 1),
        ("small", 2, "p02", 1, 1),
    ]
    assert sorted(actual.collect()) == expected
    assert expanded_ids == ["large"]
