"""Tests for the shuffle behavior and output files of the wide table export."""

import gzip
import re

import pytest

from buyerscope.operators import wide
from buyerscope.plans.wide_tables import order_facts_geo
from buyerscope.session import temporary_settings
from buyerscope.sources.tables import Marketplace
from tests.shops import Shop
from tests.support import get_final_plan


@pytest.fixture(scope="module")
def shop_with_repeats(tmp_path_factory):
    shop = Shop()
    shop.order("u", prices=[1, 2], scores=[5, 5])
    for table in ("order_items", "order_payments"):
        shop.rows[table] *= 2
    return shop.save(tmp_path_factory.mktemp("repeats"))


def test_deduplication_adds_no_extra_shuffle(spark, shop_with_repeats):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        facts_df = wide.located_fact_rows(Marketplace(spark, shop_with_repeats))
        shuffle_keys = " ".join(
            re.findall(r"Exchange hashpartitioning\((.*)", get_final_plan(facts_df))
        )
    assert "order_id" in shuffle_keys and not re.search(
        "price|payment_value|review_score", shuffle_keys
    )
    assert len(facts_df.collect()) == 2


def test_export_is_gzipped_unless_compression_is_disabled(
    spark, shop_with_repeats, tmp_path
):
    def read_lines(decompress):
        parts = (tmp_path / "order_facts_geo" / "facts").glob("part-*")
        return {
            line
            for part in parts
            for line in decompress(part.read_bytes()).decode().splitlines()
        }

    order_facts_geo(spark, shop_with_repeats, str(tmp_path))
    gzip_lines = read_lines(gzip.decompress)
    order_facts_geo(spark, shop_with_repeats, str(tmp_path), compression="none")
    assert gzip_lines == read_lines(bytes)
    assert len(gzip_lines) == 3 and ",".join(wide.GEO_FACT_COLUMNS) in gzip_lines
