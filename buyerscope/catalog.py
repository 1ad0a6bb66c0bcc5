"""Job registry. Each job takes a SparkSession and an input directory and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from buyerscope.plans import (
    churn,
    clustering,
    cohorts,
    exploration,
    hypotheses,
    ingestion,
    maps,
    quality,
    reports,
    risk,
    segments,
    services,
    wide_tables,
)
from buyerscope.streaming import customers, orders

_JOBS = (
    ingestion.load_csv_exports,
    ingestion.ingest_item_exports,
    ingestion.merge_order_updates,
    quality.null_profile,
    quality.duplicate_count,
    quality.unmatched_keys,
    quality.clean_source_tables,
    quality.order_quality_monitor,
    wide_tables.order_facts,
    wide_tables.clean_order_facts,
    wide_tables.order_facts_geo,
    segments.customer_segments,
    segments.customer_segments_order_grain,
    segments.segment_playbook,
    segments.segment_distribution,
    segments.segments_by_state,
    segments.top_customers,
    segments.segment_timeline,
    segments.risk_timeline_from_saved_labels,
    segments.approx_abc_classes,
    risk.rfm_labels,
    risk.rfm_labels_uncleaned,
    risk.rfm_summary,
    risk.approx_rfm_edges,
    risk.refresh_risk_labels,
    risk.monthly_risk_migration,
    risk.risk_band_backtest,
    risk.risk_confusion_matrix,
    risk.risk_classification_report,
    cohorts.cohort_retention,
    cohorts.cohort_retention_by_state,
    cohorts.cohort_matrix,
    cohorts.cohort_matrix_by_state,
    cohorts.cohort_assignment,
    cohorts.cohort_retention_by_segment,
    cohorts.cohort_revenue,
    cohorts.repeat_purchase_curve,
    cohorts.approx_active_customers,
    cohorts.product_recommendations,
    maps.geo_centroids,
    maps.customer_locations,
    maps.segment_geo_points,
    maps.segment_heatmap,
    maps.delivery_routes,
    clustering.client_profiles,
    clustering.extended_profiles,
    clustering.prune_collinear,
    clustering.kmeans_segments,
    clustering.cluster_profiles,
    clustering.kmeans_study_labels,
    clustering.kmeans_sweep,
    clustering.combined_segments,
    clustering.combined_feature_correlations,
    churn.churn_training_set,
    churn.class_weights,
    churn.churn_random_forest,
    churn.churn_boosted_trees,
    churn.churn_neural_net,
    churn.churn_model_comparison,
    churn.churn_model_tuning,
    churn.score_saved_model,
    churn.predict_churn,
    churn.repurchase_forecast,
    exploration.price_histogram,
    exploration.price_density,
    exploration.category_distributions,
    exploration.purchase_dynamics,
    exploration.review_distribution,
    exploration.eda_report,
    reports.top_locations,
    reports.top_city_metrics,
    reports.slowest_cities,
    reports.city_group_frequency,
    reports.seller_state_rating,
    reports.top_categories,
    reports.top_categories_in_city,
    reports.category_delivery_score,
    reports.listing_vs_orders,
    reports.price_vs_freight,
    reports.monthly_orders,
    reports.orders_by_hour,
    reports.orders_by_weekday,
    reports.score_by_month,
    reports.score_by_season,
    reports.review_drivers,
    reports.delivery_and_price_by_score,
    reports.basket_size_vs_score,
    reports.reviewer_frequency,
    reports.purchases_vs_reviewing,
    reports.repeat_by_weekday,
    reports.delivery_by_repeat,
    reports.repeat_by_price_band,
    reports.payment_type_value,
    reports.customer_ltv,
    reports.ltv_histogram,
    reports.ltv_density,
    hypotheses.hypothesis_report,
    hypotheses.hypothesis_significance,
    services.run_services,
    orders.stream_order_state,
    orders.stream_paid_orders,
    customers.stream_monthly_orders,
    customers.stream_cohort_counts,
    customers.stream_rfm_metrics,
    customers.stream_churn_scoring,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _JOBS}
