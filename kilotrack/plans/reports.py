"""Report jobs over the stored table.

Each job takes a session and the folder holding the service's tables, reads
what it needs with explicit schemas, and returns its result lazily. The
parameters are the defaults the dashboard uses; the operators in
``kilotrack.operators`` take any others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilotrack.operators import filters, summary, weekly
from kilotrack.sources import tables

# Default number of weeks shown after the baseline week.
WEEKS_LIMIT = 4


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.weight_entries(spark, tables_dir)


def weekly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's last 4 weeks with data after a baseline week, scored for losing weight."""
    return weekly.weekly_report(_entries(spark, tables_dir), "lose", None, None, WEEKS_LIMIT)


def weekly_report_by_goal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same weeks as ``weekly_report``, scored for losing, gaining and keeping weight."""
    return weekly.weekly_report_by_goal(_entries(spark, tables_dir), weeks_limit=WEEKS_LIMIT)


def weekly_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly.weekly_aggregates(_entries(spark, tables_dir), "lose")


def weekly_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly.weekly_average(_entries(spark, tables_dir))


def weekly_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly.weekly_change(_entries(spark, tables_dir))


def weekly_change_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly.weekly_change_pct(_entries(spark, tables_dir))


def net_calories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly.net_calories(_entries(spark, tables_dir))


def goal_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly.goal_result(_entries(spark, tables_dir))


def last_n_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly.last_n_weeks(weekly_aggregates(spark, tables_dir), WEEKS_LIMIT)


def reset_reference_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly.reset_reference_week(weekly_aggregates(spark, tables_dir))


def latest_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly.latest_week(weekly_report(spark, tables_dir))


def progress_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.progress_metrics(weekly_aggregates(spark, tables_dir))


def progress_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.progress_summary(_entries(spark, tables_dir), None, None, WEEKS_LIMIT)


def relative_total_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.relative_total_change(weekly_report(spark, tables_dir))


def trend_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.trend_series(weekly_report(spark, tables_dir))


def format_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.format_report(weekly_report(spark, tables_dir))


def healthy_rate_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.healthy_rate_weeks(_entries(spark, tables_dir))


def weekly_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.weekly_gaps(_entries(spark, tables_dir))


def goal_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.goal_scorecard(_entries(spark, tables_dir))


def weekly_population_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.weekly_population_stats(_entries(spark, tables_dir))


def weekly_change_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.weekly_change_quantiles(_entries(spark, tables_dir))


def weekly_median_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.weekly_median_weight(_entries(spark, tables_dir))


def latest_entry_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.latest_entry_date(_entries(spark, tables_dir))


def latest_entry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.latest_entry(_entries(spark, tables_dir))


def daily_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily table for the last quarter of 2026, newest first."""
    return summary.daily_history(_entries(spark, tables_dir), dt.date(2026, 10, 1), dt.date(2026, 12, 31))


def filter_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored entries of the summer of 2026."""
    return filters.filter_date_range(_entries(spark, tables_dir), dt.date(2026, 6, 1), dt.date(2026, 8, 31))


def filter_lookback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily view's default: the last 4 weeks of calendar days up to 2026-12-31."""
    return filters.filter_lookback(_entries(spark, tables_dir), 4, dt.date(2026, 12, 31))


def most_active_user(entries: DataFrame) -> DataFrame:
    """One-row DataFrame: the user with the most rows, ties to the smallest id."""
    counts = entries.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("user_id")).limit(1).select("user_id")


def entries_for_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All entries of the most active user, chosen inside the plan (no value passes through the driver)."""
    entries = _entries(spark, tables_dir)
    return filters.entries_for_user(entries, F.broadcast(most_active_user(entries)))
