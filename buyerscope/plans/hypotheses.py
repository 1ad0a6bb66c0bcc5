"""Jobs that evaluate 18 business hypotheses by comparing effect sizes with thresholds.

With billions of rows every difference is statistically significant, so verdicts are based on
whether an effect is large enough to act on, not on p-values. For smaller datasets,
``hypothesis_significance`` tests whether group differences are statistically significant.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buyerscope.frames import create_local_df
from buyerscope.functions.aggregates import FACT_ROWS, fact_mean, fact_rows
from buyerscope.functions.dates import delivery_days, month_range, season_index
from buyerscope.operators import reports
from buyerscope.operators.correlation import correlation_matrix
from buyerscope.operators.effects import (
    Effect,
    correlation,
    lift,
    coefficient_of_variation,
)
from buyerscope.operators.facts import Facts, clean_facts
from buyerscope.operators.measures import total
from buyerscope.operators.variance import compute_anova
from buyerscope.plans.inputs import read_clean_facts
from buyerscope.runtime import once, run_concurrently_by_key, materialize_as_parquet
from buyerscope.sources.outputs import JobOutput
from buyerscope.sources.schemas import DELIVERED, FACT_TABLES, PURCHASED
from buyerscope.sources.tables import Marketplace, Tables

_IN_LARGE_CITY = "city_group = 'Large City'"


class Hypothesis(NamedTuple):
    """A claim that is confirmed if the effect size in its report reaches the signed ``threshold``.

    For a two-part claim, ``also`` holds the report name and effect of the second part.
    """

    claim: str
    report: str
    effect: Effect
    threshold: float
    either_sign: bool = False
    also: tuple[str, Effect] | None = None

    def parts(self) -> list[tuple[str, Effect]]:
        """Return the report name and effect for each part of the claim."""
        return [(self.report, self.effect), *filter(None, [self.also])]

    def verdict(self, effect_sizes: Sequence[float | None]) -> str:
        """Return the verdict for the given effect sizes, or ``undecided`` if all are None."""
        meets_threshold = [
            (abs(size) if self.either_sign else size) / self.threshold >= 1
            for size in effect_sizes
            if size is not None
        ]
        if not any(meets_threshold):
            return "not confirmed" if meets_threshold else "undecided"
        return (
            "confirmed"
            if sum(meets_threshold) == len(effect_sizes)
            else "partly confirmed"
        )

    def judge(self, evidence: Mapping[str, DataFrame]) -> tuple:
        """Evaluate the claim and return its verdict row, without ``hypothesis_no``."""
        results = [
            (name, e.description, e.size(evidence[name])) for name, e in self.parts()
        ]
        first, second, *_ = *results, (None, None, None)
        return (
            self.claim,
            *first,
            self.threshold,
            self.verdict([r[-1] for r in results]),
            *second,
        )


HYPOTHESES = (
    Hypothesis(
        "Customers in the large cities buy more often than others.",
        report="city_group_frequency",
        effect=lift("mean_rows", _IN_LARGE_CITY, weight="customers"),
        threshold=0.05,
    ),
    Hypothesis(
        "Products with more photos are ordered more often.",
        report="listing_vs_orders",
        effect=correlation("photos_correlation"),
        threshold=0.1,
    ),
    Hypothesis(
        "Customers who had a delivery to review buy more than others.",
        report="reviewer_frequency",
        effect=lift("mean_rows", "has_delivered", weight="customers"),
        threshold=0.05,
    ),
    Hypothesis(
        "Some payment types go with larger payments.",
        report="payment_type_value",
        effect=coefficient_of_variation("mean_payment"),
        threshold=0.05,
    ),
    Hypothesis(
        "Products with longer descriptions sell more.",
        report="listing_vs_orders",
        effect=correlation("description_correlation"),
        threshold=0.1,
    ),
    Hypothesis(
        "Purchases peak in some months, beyond the trend.",
        report="monthly_orders",
        effect=coefficient_of_variation("over_trend", weight="1"),
        threshold=0.1,
    ),
    Hypothesis(
        "Review scores fall as delivery takes longer.",
        report="score_vs_delivery",
        effect=correlation(),
        threshold=-0.1,
    ),
    Hypothesis(
        "Purchases on some weekdays come more often from repeat customers.",
        report="repeat_by_weekday",
        effect=coefficient_of_variation("repeat_share"),
        threshold=0.05,
    ),
    Hypothesis(
        "People buy more at some hours of the day.",
        report="orders_by_hour",
        effect=coefficient_of_variation(FACT_ROWS, weight="1"),
        threshold=0.05,
    ),
    Hypothesis(
        "People buy more on some days of the week.",
        report="orders_by_weekday",
        effect=coefficient_of_variation(FACT_ROWS, weight="1"),
        threshold=0.05,
    ),
    Hypothesis(
        "Repeat customers got their goods faster than others.",
        report="delivery_by_repeat",
        effect=lift("mean_delivery_days", "is_repeat"),
        threshold=-0.03,
    ),
    Hypothesis(
        "Cheap goods go more often to repeat customers than expensive ones.",
        report="repeat_by_price_band",
        effect=lift("repeat_share", "price_band = 'Cheap'"),
        threshold=0.05,
    ),
    Hypothesis(
        "Persons who order more are more likely to leave a review.",
        report="purchases_vs_reviewing",
        effect=correlation(),
        threshold=0.1,
    ),
    Hypothesis(
        "Sellers from different states get different review scores.",
        report="seller_state_rating",
        effect=coefficient_of_variation("mean_score"),
        threshold=0.02,
    ),
    Hypothesis(
        "Larger orders get different review scores.",
        report="basket_size_vs_score",
        effect=correlation(),
        threshold=0.1,
        either_sign=True,
    ),
    Hypothesis(
        "Review scores vary with the month and the season of purchase.",
        report="score_by_month",
        effect=coefficient_of_variation("mean_score"),
        also=("score_by_season", coefficient_of_variation("mean_score")),
        threshold=0.02,
    ),
    Hypothesis(
        "Customers in the large cities make larger payments and pay more for freight.",
        report="city_group_charges",
        effect=lift("mean_payment", _IN_LARGE_CITY),
        also=("city_group_charges", lift("mean_freight", _IN_LARGE_CITY)),
        threshold=0.05,
    ),
    Hypothesis(
        "Orders that scored 1 or 2 took longer to arrive than others.",
        report="delivery_and_price_by_score",
        effect=lift("mean_delivery_days", "review_score <= 2"),
        threshold=0.05,
    ),
)


def hypothesis_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate 18 hypotheses about cities, listings, payments, timing, delivery and reviews.

    Returns one row per hypothesis, with its effect size, threshold and verdict. Writes the
    verdicts table, and the supporting reports under ``evidence``.
    """
    builders = _make_report_builders(
        Marketplace(spark, input_dir).require(*FACT_TABLES)
    )
    output = JobOutput(spark, output_dir, "hypothesis_report")
    evidence = run_concurrently_by_key(
        spark,
        list(builders),
        lambda name: output.write_table(f"evidence/{name}", builders[name]()),
    )
    results = run_concurrently_by_key(
        spark, HYPOTHESES, lambda hypothesis: hypothesis.judge(evidence)
    )
    verdicts = create_local_df(
        spark,
        ((number, *row) for number, row in enumerate(results.values(), start=1)),
        "hypothesis_no int, claim string, evidence string, measure string, effect double, "
        "threshold double, verdict string, "
        "second_evidence string, second_measure string, second_effect double",
    )
    return output.write_table("verdicts", verdicts)


def hypothesis_significance(
    spark: SparkSession, input_dir: str, level: float = 0.05
) -> DataFrame:
    """Test group differences for statistical significance using one-way ANOVA.

    Returns one row for each of seven comparisons. An order contributes one observation, its mean,
    to each group it appears in, because its fact rows are not independent. The top ten cities by
    volume each form a group, and all other cities are pooled. ``eta_squared`` is the share of
    variance explained by the groups; for large samples it is more informative than ``significant``.
    """
    totals = ["payment_value", "freight_value", "review_score"]
    grouped_df = _lazy_stored_groups(
        read_clean_facts(spark, input_dir),
        by=["payment_type", "seller_state", "review_score"],
        totals=totals,
        keep=["customer_city", PURCHASED, DELIVERED],
    )()
    top_cities = [
        row.customer_city
        for row in reports.compute_top_city_metrics(grouped_df, 10).collect()
    ]
    city = F.when(F.col("customer_city").isin(top_cities), F.col("customer_city"))
    comparisons = {
        "payment_by_type": ("payment_value", F.col("payment_type")),
        "score_by_seller_state": ("review_score", F.col("seller_state")),
        "score_by_month": ("review_score", F.month(PURCHASED)),
        "score_by_season": ("review_score", season_index(PURCHASED)),
        "payment_by_city": ("payment_value", city),
        "freight_by_city": ("freight_value", city),
        "days_by_score": ("delivery_days", F.col("review_score")),
    }
    delivery_df = grouped_df.withColumn(
        "delivery_days_sum", delivery_days() * F.col(FACT_ROWS)
    )

    def run_anova(name: str) -> tuple:
        measure, group_col = comparisons[name]
        orders = delivery_df.groupBy("order_id", group_col.alias("label"))
        anova = compute_anova(
            orders.agg(fact_mean(measure).alias("value")), "label", "value"
        )
        return name, *anova, anova.is_significant(level)

    return create_local_df(
        spark,
        run_concurrently_by_key(spark, list(comparisons), run_anova).values(),
        "test_name string, observations bigint, group_count bigint, eta_squared double, "
        "f_statistic double, significant boolean",
    )


def _make_report_builders(tables: Tables) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder per report. They share two materialized aggregations of the clean facts."""
    facts = clean_facts(tables)
    get_orders = _lazy_stored_groups(
        facts,
        by=["payment_type", "review_score"],
        totals=["payment_value", "price", "freight_value", "review_score"],
        keep=["order_status", "customer_city", PURCHASED, DELIVERED],
    )
    get_items = _lazy_stored_groups(
        facts,
        by=[*reports.LISTING_COLUMNS, "price", "seller_state"],
        totals=["review_score"],
    )
    return {
        "city_group_frequency": lambda: reports.compute_city_group_frequency(
            get_orders()
        ),
        "city_group_charges": lambda: _compute_city_group_charges(get_orders()),
        "payment_type_value": lambda: reports.compute_mean_payment(
            get_orders(), "payment_type"
        ),
        "reviewer_frequency": lambda: reports.compute_frequency_by_order_status(
            get_orders()
        ),
        "monthly_orders": lambda: _with_trend(reports.monthly_volume(get_orders())),
        "orders_by_hour": lambda: _fill_missing_periods(
            reports.compute_hourly_volume(get_orders()), 24
        ),
        "orders_by_weekday": lambda: _fill_missing_periods(
            reports.compute_weekday_volume(get_orders()), 7
        ),
        "repeat_by_weekday": lambda: reports.compute_repeat_share_by_weekday(
            get_orders()
        ),
        "delivery_by_repeat": lambda: reports.compute_delivery_by_repeat_status(
            get_orders()
        ),
        "score_by_month": lambda: reports.score_by_month(get_orders()),
        "score_by_season": lambda: reports.score_by_season(get_orders()),
        "score_vs_delivery": lambda: _correlate_score_with_delivery(get_orders()),
        "delivery_and_price_by_score": lambda: reports.compute_delivery_and_price_by_score(
            get_orders()
        ),
        "basket_size_vs_score": lambda: reports.correlate_basket_size_with_score(
            _regroup(get_orders())
        ),
        "listing_vs_orders": lambda: reports.correlate_listings_with_orders(
            _regroup(get_items(), *reports.LISTING_COLUMNS)
        ),
        "repeat_by_price_band": lambda: reports.repeat_by_price_band(get_items()),
        "seller_state_rating": lambda: reports.compute_seller_state_rating(get_items()),
        "purchases_vs_reviewing": lambda: reports.purchases_vs_reviewing(tables),
    }


def _lazy_stored_groups(
    facts: Facts, by: Sequence[str], totals: Sequence[str], keep: Sequence[str] = ()
) -> Callable[[], DataFrame]:
    measures = [total(column) for column in totals]
    columns = [
        "order_id",
        "customer_id",
        *keep,
        *by,
        FACT_ROWS,
        *(m.name for m in measures),
    ]
    return once(
        lambda: materialize_as_parquet(
            facts.per_order(*measures, by=by).select(*columns)
        )
    )


def _regroup(grouped_df: DataFrame, *by: str) -> DataFrame:
    """Roll up finer-grained aggregates to one row per order and ``by`` columns."""
    sum_cols = (FACT_ROWS, "review_score_sum")
    return (
        grouped_df.groupBy("order_id", *by)
        .sum(*sum_cols)
        .toDF("order_id", *by, *sum_cols)
    )


def _fill_missing_periods(volume: DataFrame, num_periods: int) -> DataFrame:
    """Zero-fill missing hours or weekdays so that they count towards the effect size."""
    zero_counts = create_local_df(
        volume.sparkSession, ((n, 0) for n in range(num_periods)), volume.schema.toDDL()
    )
    return volume.union(zero_counts).groupBy(volume.columns[0]).agg(fact_rows())


def _with_trend(volume: DataFrame) -> DataFrame:
    """Zero-fill missing months and detrend volume using a centred three-month moving average."""
    month_window = Window.orderBy("month_start")
    fill_until = F.coalesce(
        F.add_months(F.lead("month_start").over(month_window), -1), "month_start"
    )
    months = (
        volume.withColumn("until", fill_until)
        .withColumn(PURCHASED, F.explode(month_range("month_start", "until")))
        .withColumn(FACT_ROWS, F.expr(f"IF({PURCHASED} = month_start, {FACT_ROWS}, 0)"))
        .transform(reports.monthly_volume)
    )
    trend = F.avg(FACT_ROWS).over(month_window.rowsBetween(-1, 1))
    return months.withColumn(
        "over_trend", F.coalesce(F.try_divide(FACT_ROWS, trend), F.lit(1.0))
    )


def _compute_city_group_charges(grouped_df: DataFrame) -> DataFrame:
    return grouped_df.groupBy(reports.city_group()).agg(
        fact_rows(),
        fact_mean("payment_value").alias("mean_payment"),
        fact_mean("freight_value").alias("mean_freight"),
    )


def _correlate_score_with_delivery(grouped_df: DataFrame) -> DataFrame:
    delivery_df = grouped_df.withColumn("delivery_days", delivery_days())
    matrix = correlation_matrix(
        delivery_df, ["review_score", "delivery_days"], FACT_ROWS
    )
    return matrix.filter("feature_a < feature_b")
