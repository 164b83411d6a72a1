"""Each analysis equals its reference SQL run by DuckDB, on clean and on odd tables."""

from __future__ import annotations

import pytest

from orderlens.functions.dates import month_ends
from orderlens.plans import (
    activity,
    catalog,
    funnel,
    history,
    jobs,
    journeys,
    merge,
    offers,
    order_facts,
    quality,
    refresh,
    retention,
    revenue,
    segments,
    versions,
)
from tests.oracle import assert_same

AS_OF = jobs.DEFAULT_AS_OF.isoformat()

CASES = {
    "funnel_summary": (jobs.funnel_summary, funnel.FUNNEL_SUMMARY_SQL),
    "repeat_purchasers": (jobs.repeat_purchasers, funnel.REPEAT_PURCHASERS_SQL),
    "person_funnel_summary": (jobs.person_funnel_summary, funnel.PERSON_FUNNEL_SUMMARY_SQL),
    "customer_cohorts": (jobs.customer_cohorts, retention.CUSTOMER_COHORTS_SQL),
    "cohort_activity": (jobs.cohort_activity, retention.COHORT_ACTIVITY_SQL),
    "retention_cohort_counts": (jobs.retention_cohort_counts, retention.RETENTION_COHORT_COUNTS_SQL),
    "retention_cohort_pivot": (jobs.retention_cohort_pivot, retention.RETENTION_COHORT_PIVOT_SQL),
    "retention_heatmap_table": (jobs.retention_heatmap_table, retention.RETENTION_HEATMAP_TABLE_SQL),
    "retention_rates": (jobs.retention_rates, retention.RETENTION_RATES_SQL),
    "weekly_cohort_counts": (jobs.weekly_cohort_counts, retention.WEEKLY_COHORT_COUNTS_SQL),
    "daily_cohort_counts": (jobs.daily_cohort_counts, retention.DAILY_COHORT_COUNTS_SQL),
    "person_retention_counts": (jobs.person_retention_counts, retention.PERSON_RETENTION_COUNTS_SQL),
    "early_repeat_rate_by_cohort": (jobs.early_repeat_rate_by_cohort, retention.EARLY_REPEAT_RATE_BY_COHORT_SQL),
    "cohort_revenue_matrix": (jobs.cohort_revenue_matrix, retention.COHORT_REVENUE_MATRIX_SQL),
    "cohort_ltv_cumulative": (jobs.cohort_ltv_cumulative, retention.COHORT_LTV_CUMULATIVE_SQL),
    "customer_revenue": (jobs.customer_revenue, revenue.CUSTOMER_REVENUE_SQL),
    "customer_revenue_quintile": (jobs.customer_revenue_quintile, revenue.CUSTOMER_REVENUE_QUINTILE_SQL),
    "revenue_quintiles": (jobs.revenue_quintiles, revenue.REVENUE_QUINTILES_SQL),
    "revenue_concentration": (jobs.revenue_concentration, revenue.REVENUE_CONCENTRATION_SQL),
    "customer_revenue_rank": (jobs.customer_revenue_rank, revenue.CUSTOMER_REVENUE_RANK_SQL),
    "top_customers_by_revenue": (jobs.top_customers_by_revenue, revenue.TOP_CUSTOMERS_BY_REVENUE_SQL),
    "revenue_pareto_cutoff": (jobs.revenue_pareto_cutoff, revenue.REVENUE_PARETO_CUTOFF_SQL),
    "repeat_vs_onetime_revenue": (jobs.repeat_vs_onetime_revenue, revenue.REPEAT_VS_ONETIME_REVENUE_SQL),
    "customer_metrics": (jobs.customer_metrics, segments.CUSTOMER_METRICS_SQL),
    "revenue_benchmarks": (jobs.revenue_benchmarks, segments.REVENUE_BENCHMARKS_SQL),
    "customer_lifecycle": (jobs.customer_lifecycle, segments.CUSTOMER_LIFECYCLE_SQL),
    "spending_tier": (jobs.spending_tier, segments.SPENDING_TIER_SQL),
    "engagement_status": (jobs.engagement_status, segments.ENGAGEMENT_STATUS_SQL),
    "action_segment": (jobs.action_segment, segments.ACTION_SEGMENT_SQL),
    "customer_segments": (jobs.customer_segments, segments.CUSTOMER_SEGMENTS_SQL),
    "action_segment_counts": (jobs.action_segment_counts, segments.ACTION_SEGMENT_COUNTS_SQL),
    "segment_revenue_summary": (jobs.segment_revenue_summary, segments.SEGMENT_REVENUE_SUMMARY_SQL),
    "orders_feed_validation": (jobs.orders_feed_validation, quality.ORDERS_FEED_VALIDATION_SQL),
    "payments_validation": (jobs.payments_validation, quality.PAYMENTS_VALIDATION_SQL),
    "order_items_validation": (jobs.order_items_validation, quality.ORDER_ITEMS_VALIDATION_SQL),
    "customers_cleanup": (jobs.customers_cleanup, quality.CUSTOMERS_CLEANUP_SQL),
    "orphan_payments": (jobs.orphan_payments, quality.ORPHAN_PAYMENTS_SQL),
    "unpaid_orders": (jobs.unpaid_orders, quality.UNPAID_ORDERS_SQL),
    "unregistered_buyers": (jobs.unregistered_buyers, quality.UNREGISTERED_BUYERS_SQL),
    "order_status_profile": (jobs.order_status_profile, quality.ORDER_STATUS_PROFILE_SQL),
    "order_payment_totals": (jobs.order_payment_totals, quality.ORDER_PAYMENT_TOTALS_SQL),
    "order_payment_reconciliation": (jobs.order_payment_reconciliation, quality.ORDER_PAYMENT_RECONCILIATION_SQL),
    "category_revenue": (jobs.category_revenue, catalog.CATEGORY_REVENUE_SQL),
    "seller_revenue": (jobs.seller_revenue, catalog.SELLER_REVENUE_SQL),
    "untranslated_categories": (jobs.untranslated_categories, catalog.UNTRANSLATED_CATEGORIES_SQL),
    "monthly_order_activity": (jobs.monthly_order_activity, activity.MONTHLY_ORDER_ACTIVITY_SQL),
    "orders_current_upsert": (jobs.orders_current_upsert, merge.ORDERS_CURRENT_UPSERT_SQL),
    "orders_daily_merge": (jobs.orders_daily_merge, merge.ORDERS_DAILY_MERGE_SQL),
    "segment_transitions": (jobs.segment_transitions,
                            segments.segment_transitions_sql(jobs.TRANSITION_FROM, jobs.DEFAULT_AS_OF)),
    "segments_monthly_history": (jobs.segments_monthly_history, segments.segments_monthly_history_sql(
        month_ends(jobs.HISTORY_FIRST_MONTH, jobs.HISTORY_LAST_MONTH))),
    "order_versions_history": (jobs.order_versions_history, versions.ORDER_VERSIONS_HISTORY_SQL),
    "nightly_refresh": (jobs.nightly_refresh, refresh.NIGHTLY_REFRESH_SQL),
    "order_fact_table": (jobs.order_fact_table, order_facts.ORDER_FACT_TABLE_SQL),
    "customer_profiles": (jobs.customer_profiles, order_facts.CUSTOMER_PROFILES_SQL.replace(
        "{segments}", segments.CUSTOMER_SEGMENTS_SQL)),
    "next_category_offers": (jobs.next_category_offers, offers.NEXT_CATEGORY_OFFERS_SQL),
    "first_order_repeat_drivers": (jobs.first_order_repeat_drivers, offers.FIRST_ORDER_REPEAT_DRIVERS_SQL),
    "category_cross_sell": (jobs.category_cross_sell, order_facts.CATEGORY_CROSS_SELL_SQL),
    "delivery_delay_by_month": (jobs.delivery_delay_by_month, order_facts.DELIVERY_DELAY_BY_MONTH_SQL),
    "signup_conversion_by_cohort": (jobs.signup_conversion_by_cohort, journeys.SIGNUP_CONVERSION_BY_COHORT_SQL),
    "repeat_purchase_gap": (jobs.repeat_purchase_gap, journeys.REPEAT_PURCHASE_GAP_SQL),
    "segment_revenue_share_history": (jobs.segment_revenue_share_history, history.segment_revenue_shares_sql(
        month_ends(jobs.SHARES_FIRST_MONTH, jobs.SHARES_LAST_MONTH))),
    "monthly_figures_as_known": (jobs.monthly_figures_as_known, history.monthly_figures_sql(
        month_ends(jobs.FIGURES_FIRST_MONTH, jobs.FIGURES_LAST_MONTH))),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name):
    tables_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same(job(spark, tables_dir), tables_dir, sql.replace("{as_of}", AS_OF))
