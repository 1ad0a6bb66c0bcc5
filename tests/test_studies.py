"""Tests for the EDA and hypothesis studies, which each combine several reports into one table."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from buyerscope.operators.variance import f_survival_function
from buyerscope.plans import sql
from buyerscope.plans.exploration import eda_report
from buyerscope.plans.hypotheses import (
    HYPOTHESES,
    hypothesis_report,
    hypothesis_significance,
)
from buyerscope.plans.reports import customer_ltv, repeat_by_weekday
from tests.shops import Shop
from tests.support import assert_matches_sql, assert_same_rows, run_reference_sql


def test_eda_report_matches_reference_sql_for_each_chart(spark, messy_shop):
    report = eda_report(spark, messy_shop).collect()
    expected = {}
    charts = {
        ("missing_values", "null_share"): ("null_profile", "column_name", "null_share"),
        ("price_histogram", "{measure}"): ("price_histogram", "bin_no", "fact_rows"),
        ("price_density", "{measure}"): ("price_density", "point_no", "density"),
        ("distribution", "{column_name}"): (
            "category_distributions",
            "column_value",
            "share",
        ),
        ("distribution", "review_score"): (
            "review_distribution",
            "review_score",
            "share",
        ),
        ("activity", "rows_per_person"): (
            "purchase_dynamics",
            "month_end",
            "rows_per_person",
        ),
    }
    for (section, subject), (name, item_column, value_column) in charts.items():
        for row in (
            run_reference_sql(messy_shop, name)
            .astype({item_column: str})
            .to_dict("records")
        ):
            expected[section, subject.format(**row), row[item_column]] = row[
                value_column
            ]
    actual = {
        r[:3]: r.fact_rows if r.section == "price_histogram" else r.value
        for r in report
    }
    assert len(report) == len(expected) and actual == pytest.approx(expected)


def test_effect_sizes_match_pandas_on_wide_table(spark, messy_shop):
    facts = run_reference_sql(messy_shop, "timed_facts")
    purchased_at = facts.order_purchase_timestamp.dt
    facts["large"] = facts.customer_city.isin(["sao paulo", "rio de janeiro"])
    facts["delivered"] = facts.order_status == "delivered"
    by_customer, by_product, by_order = map(
        facts.groupby, ("customer_id", "product_id", "order_id")
    )
    monthly_counts = facts.groupby("month_start").size().asfreq("MS", fill_value=0)
    seasons = purchased_at.month % 12 // 3
    days_by_score = (
        facts.groupby("review_score").delivery_time.transform("mean").round(2)
    )

    def compute_lift(values, mask):
        return values[mask].mean() / values[~mask].mean() - 1

    def compute_cv(values):
        return np.std(values) / abs(np.mean(values))

    def compute_between_group_cv(groups, column):
        return compute_cv(facts[column].groupby(groups).transform("mean"))

    expected = [
        compute_lift(by_customer.size(), by_customer.large.any()),
        by_product.product_photos_qty.mean().corr(by_product.order_id.nunique()),
        compute_lift(by_customer.size(), by_customer.delivered.any()),
        compute_between_group_cv(facts.payment_type, "payment_value"),
        by_product.product_description_lenght.mean().corr(by_product.size()),
        compute_cv(
            (monthly_counts / monthly_counts.rolling(3, 1, center=True).mean()).fillna(
                1
            )
        ),
        facts.review_score.corr(facts.delivery_time),
        compute_between_group_cv(purchased_at.weekday, "is_repeat"),
        compute_cv(np.bincount(purchased_at.hour, minlength=24)),
        compute_cv(np.bincount(purchased_at.weekday, minlength=7)),
        compute_lift(facts.delivery_time, facts.is_repeat),
        compute_lift(facts.is_repeat, facts.price < facts.price.median()),
        run_reference_sql(messy_shop, "purchases_vs_reviewing").correlation[0],
        compute_between_group_cv(facts.seller_state, "review_score"),
        by_order.size().corr(by_order.review_score.mean()),
        compute_between_group_cv(purchased_at.month, "review_score"),
        compute_lift(facts.payment_value, facts.large),
        compute_lift(days_by_score, facts.review_score <= 2),
    ]
    report = sorted(hypothesis_report(spark, messy_shop).collect())
    assert [row.effect for row in report] == pytest.approx(expected)
    assert report[15].second_effect == pytest.approx(
        compute_between_group_cv(seasons, "review_score")
    )
    assert report[16].second_effect == pytest.approx(
        compute_lift(facts.freight_value, facts.large)
    )


def get_confirmed_hypotheses(spark, shop, data_dir):
    report = hypothesis_report(spark, shop.save(data_dir)).collect()
    return {
        r.hypothesis_no: r.verdict
        for r in report
        if r.verdict.startswith(("conf", "partly"))
    }


def test_periods_without_purchases_count_as_evidence(spark, tmp_path):
    shop = Shop()
    for day in ("2018-01-08", "2018-01-09", "2018-11-05", "2018-11-06"):
        for hour in (10, 11):
            shop.order(f"{day} {hour}", f"{day} {hour}:00")
    assert get_confirmed_hypotheses(spark, shop, tmp_path) == dict.fromkeys(
        [6, 9, 10], "confirmed"
    )


def test_uniformly_distributed_orders_confirm_no_hypotheses(spark, tmp_path):
    shop = Shop()
    for i in range(4 * 24 * 7):
        shop.order(f"u{i}", str(datetime(2018, 1, 1) + timedelta(hours=13 * i)))
    assert get_confirmed_hypotheses(spark, shop, tmp_path) == {}


def test_only_injected_effects_are_confirmed(spark, tmp_path):
    rng, shop = random.Random(5), Shop()
    for i in range(24 * 7):
        delivery_days = rng.randrange(1, 25)
        city = rng.choice(["sao paulo", "elsewhere"])
        amount = 200 if city == "sao paulo" else 100
        purchased_at = str(datetime(2018, 1, 1) + timedelta(hours=i))
        order_kwargs = {
            "delivery": timedelta(delivery_days),
            "scores": [5 - delivery_days // 5],
        }
        shop.order(f"u{i}", purchased_at, [amount], customer_city=city, **order_kwargs)
    expected = {7: "confirmed", 17: "partly confirmed", 18: "confirmed"}
    assert get_confirmed_hypotheses(spark, shop, tmp_path) == expected


def test_studies_report_no_findings_for_empty_input(spark, empty_shop):
    verdicts = [row.verdict for row in hypothesis_report(spark, empty_shop).collect()]
    assert verdicts == ["undecided"] * 18
    assert {row.section for row in eda_report(spark, empty_shop).collect()} == {
        "missing_values"
    }


def test_evidence_tables_match_reference_sql(spark, messy_shop, tmp_path):
    hypothesis_report(spark, messy_shop, str(tmp_path))
    for name in {hypothesis.report for hypothesis in HYPOTHESES} & set(sql.names()):
        evidence_df = spark.read.parquet(
            f"{tmp_path}/hypothesis_report/evidence/{name}"
        )
        if "fact_rows" in evidence_df.columns:
            evidence_df = evidence_df.where("fact_rows > 0")
        assert_matches_sql(
            evidence_df.drop("over_trend"), messy_shop, sql.load_statement(name)
        )


def test_repeat_purchases_can_be_keyed_by_customer_unique_id(spark, tmp_path):
    shop = Shop()
    shop.order("twice", prices=[10])
    shop.order("twice", prices=[30])
    shop.order("once")
    input_dir = shop.save(tmp_path)
    customer_key = "customer_unique_id"
    assert repeat_by_weekday(spark, input_dir).first().repeat_share == 0
    assert repeat_by_weekday(
        spark, input_dir, customer_key
    ).first().repeat_share == pytest.approx(2 / 3)
    assert sorted(customer_ltv(spark, input_dir, customer_key).collect()) == [
        ("once", 1, 10, 10),
        ("twice", 2, 20, 40),
    ]


def test_anova_matches_pandas_on_wide_table(spark, messy_shop):
    facts = run_reference_sql(messy_shop, "timed_facts")
    month = facts.month_start.dt.month
    top_cities = run_reference_sql(messy_shop, "top_city_metrics")
    city = facts.customer_city.where(
        facts.customer_city.isin(top_cities.customer_city), "the rest"
    )
    comparisons = {
        "payment_by_type": (facts.payment_value, facts.payment_type),
        "score_by_seller_state": (facts.review_score, facts.seller_state),
        "score_by_month": (facts.review_score, month),
        "score_by_season": (facts.review_score, month % 12 // 3),
        "payment_by_city": (facts.payment_value, city),
        "freight_by_city": (facts.freight_value, city),
        "days_by_score": (facts.delivery_time, facts.review_score),
    }
    expected = []
    for name, (values, groups) in comparisons.items():
        order_means = values.groupby([groups, facts.order_id]).mean()
        group_means = order_means.groupby(level=0).transform("mean")
        ss_between = ((group_means - order_means.mean()) ** 2).sum()
        ss_within = ((order_means - group_means) ** 2).sum()
        n, k = len(order_means), groups.nunique()
        f_statistic = (ss_between / (k - 1)) / (ss_within / (n - k))
        expected.append(
            (name, n, k, ss_between / (ss_between + ss_within), f_statistic)
        )
    actual_df = hypothesis_significance(spark, messy_shop).drop("significant")
    assert_same_rows(actual_df.collect(), expected)


def test_significance_requires_multiple_groups_and_within_group_variance(
    spark, empty_shop, tmp_path
):
    shop = Shop()
    for city, amount in zip("aaabbb", (1, 2, 3, 7, 8, 9)):
        shop.order("u", payments=[amount], prices=[1] * amount, customer_city=city)
    report = hypothesis_significance(spark, shop.save(tmp_path)).collect()
    actual = {row.test_name: row[1:] for row in report}
    assert actual["payment_by_city"] == pytest.approx((6, 2, 54 / 58, 54, True))
    assert actual["payment_by_type"] == (6, 1, 0, None, None)
    assert actual["freight_by_city"] == (6, 2, None, None, None)
    empty_shop_report = hypothesis_significance(spark, empty_shop).collect()
    assert [row[1:] for row in empty_shop_report] == [(0, 0, None, None, None)] * 7


# Published 0.95 quantiles of the F distribution, by their degrees of freedom.
@pytest.mark.parametrize(
    "between, within, quantile",
    [
        (1, 1, 161.448),
        (2, 10, 4.1028),
        (10, 20, 2.3479),
        (1, 10**10, 3.8415),
        (24, 10**9, 1.5173),
    ],
)
def test_f_survival_function_matches_published_quantiles(between, within, quantile):
    assert f_survival_function(quantile, between, within) == pytest.approx(
        0.05, abs=2e-5
    )
    assert f_survival_function(1 / quantile, within, between) == pytest.approx(
        0.95, abs=2e-5
    )
