"""Plans for event, order and user analytics, and for models trained on that data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shoptally.functions.clock import utc
from shoptally.models import forecast, risk, segments
from shoptally.reports import archive, orders, users
from shoptally.sources.dataset import Dataset
from shoptally.sources.table import MonthlyTable
from shoptally.workspace import new_temp_path

# Default cutoffs: models train on earlier data and predict on later data.
SCORING_CUTOFF = utc("2026-04-01")
FORECAST_DAY = utc("2026-04-02")


def flatten_payload_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write current events to a table with their payload fields flattened into typed columns."""
    table = MonthlyTable(
        spark, new_temp_path(spark, "event-details"), archive.DETAILS_LAYOUT
    )
    table.append(archive.event_details(Dataset(spark, data_dir).archive()))
    return table.read()


def event_correction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each corrected event, with validity intervals."""
    return archive.correction_history(Dataset(spark, data_dir).archive())


def order_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order as unpaid, paid, refunded or inconsistent."""
    return orders.settlement(Dataset(spark, data_dir).archive())


def refunds_by_order_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute refund rates, attributing each refund to the hour and channel of its order."""
    return orders.refunds_by_order_hour(Dataset(spark, data_dir).archive())


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's orders by funnel stage: payment attempted, paid and never refunded."""
    return orders.checkout_funnel(Dataset(spark, data_dir).archive())


def payment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payment successes, failures and processing time per hour and channel."""
    return orders.payment_outcomes(Dataset(spark, data_dir).archive())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per day and channel."""
    return orders.order_value_quantiles(Dataset(spark, data_dir).archive())


def top_users_by_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by GMV per day and channel."""
    return users.top_by_gmv(Dataset(spark, data_dir).archive())


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for buyer cohorts defined by first order date."""
    return users.cohort_retention(Dataset(spark, data_dir).archive())


def heavy_hitter_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users that account for at least 1% of a topic's traffic."""
    return users.heavy_hitters(Dataset(spark, data_dir).archive())


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of users linked by shared orders."""
    return users.linked_groups(Dataset(spark, data_dir).archive())


def forecast_hourly_traffic(
    spark: SparkSession, data_dir: str, day: datetime = FORECAST_DAY
) -> DataFrame:
    """Forecast a day's hourly events and GMV per channel from the prior week, alongside actuals."""
    return forecast.forecast_day(Dataset(spark, data_dir).states(), day)


def refund_risk_scores(
    spark: SparkSession, data_dir: str, cutoff: datetime = SCORING_CUTOFF
) -> DataFrame:
    """Predict the refund probability of each new order, training on earlier orders."""
    return risk.refund_risk_scores(Dataset(spark, data_dir).archive(), cutoff)


def payment_failure_scores(
    spark: SparkSession, data_dir: str, cutoff: datetime = SCORING_CUTOFF
) -> DataFrame:
    """Predict the failure probability of each new payment attempt, training on earlier attempts."""
    return risk.payment_failure_scores(Dataset(spark, data_dir).archive(), cutoff)


def user_spend_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into four segments by recency, frequency and monetary value (RFM)."""
    return segments.cluster_users_by_spend(Dataset(spark, data_dir).archive())
