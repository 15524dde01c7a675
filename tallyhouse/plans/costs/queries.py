"""Cost reports over a directory of raw tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.plans.costs import (
    breakdowns,
    budgets,
    changes,
    chargeback,
    savings,
    tags,
)
from tallyhouse.plans.costs.cost_centers import classify_cost_centers
from tallyhouse.plans.costs.explanation import explain_changes
from tallyhouse.plans.costs.forecast import forecast_spend
from tallyhouse.plans.costs.ledger import to_ledger
from tallyhouse.plans.costs.top_spenders import find_top_spenders
from tallyhouse.sources.raw import read_raw


def _load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_ledger(read_raw(spark, data_dir, "billing"))


def billing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ledger's size, date range and total spend."""
    return breakdowns.summary(_load_ledger(spark, data_dir))


def spend_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total spend used as the basis for shares and savings."""
    return billing_summary(spark, data_dir).select("total")


def spend_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by service and usage type."""
    return breakdowns.by_service(_load_ledger(spark, data_dir))


def spend_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by service, splitting only EC2 by usage type."""
    return breakdowns.by_service(_load_ledger(spark, data_dir), split=["AmazonEC2"])


def spend_by_env(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by environment."""
    return breakdowns.by_env(_load_ledger(spark, data_dir))


def env_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of production spend to development spend."""
    return breakdowns.env_spend_ratio(_load_ledger(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spend and its month-over-month change."""
    return breakdowns.monthly_trend(_load_ledger(spark, data_dir))


def monthly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in spend between consecutive months."""
    return breakdowns.monthly_changes(_load_ledger(spark, data_dir))


def spend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend for every combination of month, service, environment and app, for drill-down dashboards."""
    return breakdowns.cube(_load_ledger(spark, data_dir))


def tag_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that have each cost allocation tag."""
    return tags.compute_tag_coverage(_load_ledger(spark, data_dir))


def tag_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each tag is missing."""
    return tags.gaps(_load_ledger(spark, data_dir))


def unattributable_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly spend that can't be charged back."""
    return tags.unattributable_by_month(_load_ledger(spark, data_dir))


def tag_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose owners for spend with no owner tag."""
    return tags.backfill_owners(_load_ledger(spark, data_dir))


def tag_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistently spelled tag values, which fragment spend and are missed by budget filters."""
    return tags.find_spelling_variants(_load_ledger(spark, data_dir))


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total for each spend category used in the savings estimates."""
    return savings.category_totals(_load_ledger(spark, data_dir))


def storage_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare storage charges with request charges."""
    return savings.storage_split(_load_ledger(spark, data_dir))


def savings_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project savings and remaining spend, per lever and combined."""
    return savings.projection(_load_ledger(spark, data_dir))


def savings_by_lever(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eligible spend and projected savings for each lever."""
    levers_df = savings_projection(spark, data_dir).filter(col("lever") != "combined")
    return levers_df.select("lever", "base", "savings_low", "savings_high")


def savings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend before and after applying all savings levers."""
    combined_df = savings_projection(spark, data_dir).filter(col("lever") == "combined")
    return combined_df.drop("lever").withColumnRenamed("base", "total")


def savings_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank apps by projected savings to help prioritize optimization."""
    return savings.rank_apps_by_savings(_load_ledger(spark, data_dir))


def idle_weekend_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's weekend spend on non-production on-demand compute."""
    return savings.weekend_idle_spend(_load_ledger(spark, data_dir))


def budget_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each app's monthly spend with its budget."""
    return budgets.alerts(_load_ledger(spark, data_dir))


def budget_breach_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date on which each budget alert would have fired."""
    return budgets.find_breach_days(_load_ledger(spark, data_dir))


def chargeback_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each app's monthly spend to cost centers."""
    return chargeback.allocate_costs(_load_ledger(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten app and service pairs by absolute change in spend."""
    return changes.top_movers(_load_ledger(spark, data_dir))


def daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when an app's spend on a service was far above its trailing median."""
    return changes.detect_daily_anomalies(_load_ledger(spark, data_dir))


def change_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each month's change in spend to a few non-overlapping slices."""
    return explain_changes(_load_ledger(spark, data_dir))


def dominant_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find app and service pairs that account for at least 0.5% of a month's gross spend."""
    return find_top_spenders(_load_ledger(spark, data_dir))


def spend_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 6, 15)
) -> DataFrame:
    """Forecast each app's month-end spend as of ``cutoff``."""
    return forecast_spend(_load_ledger(spark, data_dir), cutoff)


def cost_center_proposals(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 6, 1)
) -> DataFrame:
    """Predict cost centers for lines dated on or after ``cutoff``, training on earlier lines."""
    return classify_cost_centers(_load_ledger(spark, data_dir), cutoff)
