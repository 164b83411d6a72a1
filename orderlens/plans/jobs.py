"""Jobs: each analysis run over the raw tables in a folder.

Every function takes ``(spark, tables_dir)``, reads only the tables it needs
with their declared schemas, and returns the result ``DataFrame`` unevaluated
(jobs that must write tables, such as merges and streams, write them and
return the written table). Parameters that the analyses expose keep their
defaults here; ``DEFAULT_AS_OF`` fixes the reference date so reruns agree. Pass ``as_of`` for newer
data, and ``folder`` to resume or replace what an earlier run wrote there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderlens.plans import (
    activity,
    approx,
    catalog,
    events,
    funnel,
    history,
    journeys,
    merge,
    models,
    offers,
    order_facts,
    quality,
    refresh,
    reports,
    retention,
    revenue,
    sampling,
    segments,
    versions,
)
from orderlens.session import job_folder
from orderlens.sources import tables as raw
from orderlens.sources.tables import read_table

# Reference date of the segment reports: the last day of the order history.
DEFAULT_AS_OF = dt.date(2023, 12, 31)
# Earlier date that segment transitions compare against.
TRANSITION_FROM = dt.date(2023, 6, 30)
# Month range of the point-in-time segment history.
HISTORY_FIRST_MONTH = dt.date(2023, 1, 1)
HISTORY_LAST_MONTH = dt.date(2023, 12, 1)
# Month ranges of the revenue share history and of the figures as they were known.
SHARES_FIRST_MONTH, SHARES_LAST_MONTH = dt.date(2021, 1, 1), dt.date(2023, 12, 1)
FIGURES_FIRST_MONTH, FIGURES_LAST_MONTH = dt.date(2021, 1, 1), dt.date(2024, 3, 1)
# Cutoff of the churn model: the label window (90 days) ends inside the history.
CHURN_CUTOFF = dt.date(2023, 9, 30)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# Funnel

def funnel_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.funnel_summary(_t(spark, tables_dir, "customers"), _t(spark, tables_dir, "shop_orders"))


def repeat_purchasers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.repeat_purchasers(_t(spark, tables_dir, "shop_orders"))


def person_funnel_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.person_funnel_summary(_t(spark, tables_dir, "customers"), _t(spark, tables_dir, "shop_orders"))


# Retention

def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.customer_cohorts(_t(spark, tables_dir, "shop_orders"))


def cohort_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.cohort_activity(_t(spark, tables_dir, "shop_orders"))


def retention_cohort_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.retention_cohort_counts(_t(spark, tables_dir, "shop_orders"))


def retention_cohort_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = retention.retention_cohort_counts(_t(spark, tables_dir, "shop_orders"))
    return retention.retention_cohort_pivot(counts, offsets=range(36))


def retention_heatmap_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = retention.retention_cohort_counts(_t(spark, tables_dir, "shop_orders"))
    return retention.retention_heatmap_table(counts)


def retention_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = retention.retention_cohort_counts(_t(spark, tables_dir, "shop_orders"))
    return retention.retention_rates(counts)


def weekly_cohort_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.weekly_cohort_counts(_t(spark, tables_dir, "shop_orders"))


def daily_cohort_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.daily_cohort_counts(_t(spark, tables_dir, "shop_orders"))


def person_retention_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.person_retention_counts(_t(spark, tables_dir, "shop_orders"),
                                             _t(spark, tables_dir, "customers"))


def early_repeat_rate_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.early_repeat_rate_by_cohort(_t(spark, tables_dir, "shop_orders"))


def cohort_revenue_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.cohort_revenue_matrix(_t(spark, tables_dir, "shop_orders"), _t(spark, tables_dir, "payments"))


def cohort_ltv_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.cohort_ltv_cumulative(_t(spark, tables_dir, "shop_orders"), _t(spark, tables_dir, "payments"))


# Revenue

def _revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.customer_revenue(_t(spark, tables_dir, "shop_orders"), _t(spark, tables_dir, "payments"))


def customer_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _revenue(spark, tables_dir)


def customer_revenue_quintile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.customer_revenue_quintile(_revenue(spark, tables_dir))


def revenue_quintiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.revenue_quintiles(_revenue(spark, tables_dir))


def revenue_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.revenue_concentration(_revenue(spark, tables_dir))


def customer_revenue_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.customer_revenue_rank(_revenue(spark, tables_dir))


def top_customers_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.top_customers_by_revenue(_revenue(spark, tables_dir))


def revenue_pareto_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.revenue_pareto_cutoff(_revenue(spark, tables_dir))


def repeat_vs_onetime_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.repeat_vs_onetime_revenue(_revenue(spark, tables_dir))


# Segments

def _metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.customer_metrics(_t(spark, tables_dir, "shop_orders"), _t(spark, tables_dir, "payments"))


def customer_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metrics(spark, tables_dir)


def revenue_benchmarks(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return segments.revenue_benchmarks(_metrics(spark, tables_dir), as_of)


def customer_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.customer_lifecycle(_metrics(spark, tables_dir))


def spending_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.spending_tier(_metrics(spark, tables_dir))


def engagement_status(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return segments.engagement_status(_metrics(spark, tables_dir), as_of)


def action_segment(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return segments.action_segment(_metrics(spark, tables_dir), as_of)


def customer_segments(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return segments.customer_segments(_t(spark, tables_dir, "shop_orders"), _t(spark, tables_dir, "payments"),
                                      as_of)


def action_segment_counts(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return segments.action_segment_counts(segments.segment_table(_metrics(spark, tables_dir), as_of))


def segment_revenue_summary(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return segments.segment_revenue_summary(segments.segment_table(_metrics(spark, tables_dir), as_of))


def segment_transitions(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return segments.segment_transitions(_t(spark, tables_dir, "shop_orders"), _t(spark, tables_dir, "payments"),
                                        TRANSITION_FROM, as_of)


def segments_monthly_history(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    return history.append_monthly_segments(_t(spark, tables_dir, "shop_orders"), _t(spark, tables_dir, "payments"),
                                           folder or job_folder(spark, "segments_history"),
                                           HISTORY_FIRST_MONTH, HISTORY_LAST_MONTH)


def segment_revenue_share_history(spark: SparkSession, tables_dir: str, first_month: dt.date = SHARES_FIRST_MONTH,
                                  last_month: dt.date = SHARES_LAST_MONTH, folder: str | None = None) -> DataFrame:
    return history.segment_revenue_shares(history.append_monthly_segments(
        _t(spark, tables_dir, "shop_orders"), _t(spark, tables_dir, "payments"),
        folder or job_folder(spark, "segments_history"), first_month, last_month))


def monthly_figures_as_known(spark: SparkSession, tables_dir: str, first_month: dt.date = FIGURES_FIRST_MONTH,
                             last_month: dt.date = FIGURES_LAST_MONTH, folder: str | None = None) -> DataFrame:
    return history.append_monthly_figures(
        _t(spark, tables_dir, "shop_orders"), _t(spark, tables_dir, "payments"),
        _t(spark, tables_dir, "payment_arrivals"), folder or job_folder(spark, "monthly_figures"),
        first_month, last_month)


# Orders and customers across all tables

def order_fact_table(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    return order_facts.order_fact_table(
        _t(spark, tables_dir, "shop_orders"), _t(spark, tables_dir, "customers"), _t(spark, tables_dir, "order_items"),
        _t(spark, tables_dir, "products"), _t(spark, tables_dir, "category_translation"),
        _t(spark, tables_dir, "payments"), folder or job_folder(spark, "order_facts"))


def customer_profiles(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return order_facts.customer_profiles(
        _t(spark, tables_dir, "customers"), _t(spark, tables_dir, "shop_orders"), _t(spark, tables_dir, "payments"),
        _t(spark, tables_dir, "order_items"), _t(spark, tables_dir, "products"),
        _t(spark, tables_dir, "category_translation"), as_of)


def category_cross_sell(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_facts.category_cross_sell(
        _t(spark, tables_dir, "shop_orders"), _t(spark, tables_dir, "order_items"), _t(spark, tables_dir, "products"),
        _t(spark, tables_dir, "category_translation"))


def next_category_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offers.next_category_offers(
        _t(spark, tables_dir, "shop_orders"), _t(spark, tables_dir, "order_items"), _t(spark, tables_dir, "products"),
        _t(spark, tables_dir, "category_translation"))


def first_order_repeat_drivers(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    names = ("shop_orders", "customers", "payments", "order_items", "products", "category_translation")
    return offers.first_order_repeat_drivers(*[_t(spark, tables_dir, name) for name in names], as_of)


def delivery_delay_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_facts.delivery_delay_by_month(_t(spark, tables_dir, "shop_orders"))


def signup_conversion_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.signup_conversion_by_cohort(_t(spark, tables_dir, "signups"), _t(spark, tables_dir, "shop_orders"))


def repeat_purchase_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.repeat_purchase_gap(_t(spark, tables_dir, "shop_orders"), _t(spark, tables_dir, "payments"))


def experiment_order_readout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.experiment_order_readout(_t(spark, tables_dir, "experiment_assignments"),
                                             _t(spark, tables_dir, "shop_orders"))


# Data quality

def orders_feed_validation(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    return quality.validate_orders_feed(_t(spark, tables_dir, "shop_orders"),
                                        folder or job_folder(spark, "orders_feed_validation"))


def payments_validation(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    return quality.validate_payments(_t(spark, tables_dir, "payments"), _t(spark, tables_dir, "shop_orders"),
                                     folder or job_folder(spark, "payments_validation"))


def order_items_validation(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    return quality.validate_order_items(_t(spark, tables_dir, "order_items"), _t(spark, tables_dir, "shop_orders"),
                                        _t(spark, tables_dir, "products"),
                                        folder or job_folder(spark, "order_items_validation"))


def customers_cleanup(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    return quality.customers_cleanup(_t(spark, tables_dir, "customers"),
                                     folder or job_folder(spark, "customers_cleanup"))


def orphan_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_payments(_t(spark, tables_dir, "payments"), _t(spark, tables_dir, "shop_orders"))


def unpaid_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unpaid_orders(_t(spark, tables_dir, "shop_orders"), _t(spark, tables_dir, "payments"))


def unregistered_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unregistered_buyers(_t(spark, tables_dir, "shop_orders"), _t(spark, tables_dir, "customers"))


def order_status_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.order_status_profile(_t(spark, tables_dir, "shop_orders"))


def order_payment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.order_payment_totals(_t(spark, tables_dir, "payments"), _t(spark, tables_dir, "shop_orders"))


def order_payment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.order_payment_reconciliation(_t(spark, tables_dir, "shop_orders"),
                                                _t(spark, tables_dir, "payments"),
                                                _t(spark, tables_dir, "order_items"))


# Catalogue and activity

def category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.category_revenue(_t(spark, tables_dir, "order_items"), _t(spark, tables_dir, "products"),
                                    _t(spark, tables_dir, "category_translation"))


def seller_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.seller_revenue(_t(spark, tables_dir, "order_items"))


def untranslated_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.untranslated_categories(_t(spark, tables_dir, "products"),
                                           _t(spark, tables_dir, "category_translation"))


def monthly_order_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.monthly_order_activity(_t(spark, tables_dir, "shop_orders"), _t(spark, tables_dir, "payments"))


# Current-orders maintenance

def orders_current_upsert(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    return merge.upsert_current_orders(_t(spark, tables_dir, "shop_orders"),
                                       folder or job_folder(spark, "orders_current"))


def orders_daily_merge(spark: SparkSession, tables_dir: str, folder: str | None = None,
                       today: dt.date | None = None) -> DataFrame:
    return merge.apply_feed_by_day(_t(spark, tables_dir, "shop_orders"),
                                   folder or job_folder(spark, "orders_by_day"), today)


def order_versions_history(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    folder = folder or job_folder(spark, "order_versions")
    versions.add_order_versions(_t(spark, tables_dir, "shop_orders"), folder)
    return versions.order_versions(spark, folder).select(
        "order_id", "version", "customer_id", "order_status", "valid_from", "valid_to", "changed_columns")


def nightly_refresh(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                    folder: str | None = None) -> DataFrame:
    return refresh.refresh_tables(
        _t(spark, tables_dir, "shop_orders"), _t(spark, tables_dir, "payments"), _t(spark, tables_dir, "order_items"),
        _t(spark, tables_dir, "products"), folder or job_folder(spark, "shop_tables"), as_of)


# Loading, reports and SQL

def load_raw_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw.load_raw_tables(spark, tables_dir)


def report_export(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                  folder: str | None = None) -> DataFrame:
    return reports.report_export(_t(spark, tables_dir, "customers"), _t(spark, tables_dir, "shop_orders"),
                                 _t(spark, tables_dir, "payments"), folder or job_folder(spark, "reports"), as_of)


def sql_runner(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    tables = raw.read_tables(spark, tables_dir, reports.SQL_TABLES)
    return reports.run_sql_analyses(spark, tables, as_of)


# Approximate answers and sampling

def approx_distinct_buyers_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_buyers_monthly(_t(spark, tables_dir, "shop_orders"))


def approx_revenue_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_revenue_deciles(_revenue(spark, tables_dir))


def approx_top_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_sellers(_t(spark, tables_dir, "order_items"))


def segment_campaign_sample(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return sampling.campaign_sample(segments.segment_table(_metrics(spark, tables_dir), as_of))


def campaign_groups(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, seed: int = 7,
                    folder: str | None = None) -> DataFrame:
    """Writes the groups, and under ``assignments`` the same as experiment assignments from the next day on."""
    folder = folder or job_folder(spark, "campaign_groups")
    drawn = sampling.campaign_groups(segments.segment_table(_metrics(spark, tables_dir), as_of),
                                     _t(spark, tables_dir, "customers"), seed)
    drawn.write.mode("overwrite").parquet(f"{folder}/groups")
    groups = spark.read.schema(drawn.schema).parquet(f"{folder}/groups")
    start = dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time())
    (sampling.as_assignments(groups, f"campaign_{as_of.isoformat()}", start)
     .write.mode("overwrite").parquet(f"{folder}/assignments"))
    return groups


# Models

def churn_propensity_model(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    return models.churn_propensity(_t(spark, tables_dir, "shop_orders"), _t(spark, tables_dir, "payments"),
                                   CHURN_CUTOFF, model_dir=folder or job_folder(spark, "churn_model"))


def rfm_kmeans_segments(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return models.rfm_kmeans(_metrics(spark, tables_dir), as_of)


def clv_forecast(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return models.clv_forecast(_t(spark, tables_dir, "shop_orders"), _t(spark, tables_dir, "payments"),
                               as_of)


# Events

def clickstream_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.clickstream_funnel(_t(spark, tables_dir, "events"))


def event_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.sessionize(_t(spark, tables_dir, "events"))


def ab_test_readout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.ab_test_readout(_t(spark, tables_dir, "events"))
