"""Exploration jobs over the enriched picks: histograms, correlations, profiles, trend."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskspan import schema as S
from taskspan import tables
from taskspan.operators import correlation, histograms, pairs, profile, trend_band
from taskspan.plans.inputs import current_picks, enriched_picks
from taskspan.session import new_work_dir
from taskspan.streaming import pick_streams


def histogram_edges(spark: SparkSession, folder: str, column: str = S.TARGET, width: float = 1.0) -> DataFrame:
    return histograms.histogram_edges(enriched_picks(spark, folder), column, width)


def histogram_fixed_width(spark: SparkSession, folder: str, column: str = S.TARGET, width: float = 1.0) -> DataFrame:
    return histograms.histogram_fixed_width(enriched_picks(spark, folder), column, width)


def histogram_equal_bins(spark: SparkSession, folder: str, column: str = S.TARGET) -> DataFrame:
    return histograms.histogram_equal_bins(enriched_picks(spark, folder), column)


def target_corr_abs(spark: SparkSession, folder: str) -> DataFrame:
    return correlation.target_correlations(enriched_picks(spark, folder), absolute=True)


def target_corr_signed(spark: SparkSession, folder: str) -> DataFrame:
    return correlation.target_correlations(enriched_picks(spark, folder), absolute=False)


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_columns(enriched_picks(spark, folder))


def profile_top_values(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return profile.profile_top_values(enriched_picks(spark, folder), k)


def correlated_pairs(spark: SparkSession, folder: str, threshold: float = 0.9) -> DataFrame:
    df = enriched_picks(spark, folder)
    numeric, _ = profile.profiled_columns(df)
    return correlation.correlated_pairs(df, numeric, threshold)


def duration_trend_line(spark: SparkSession, folder: str) -> DataFrame:
    return correlation.linear_trend(enriched_picks(spark, folder))


def duration_trend_band(spark: SparkSession, folder: str) -> DataFrame:
    """The 95% confidence band around the trend of pick time on the volume-weight product."""
    return trend_band.trend_band(enriched_picks(spark, folder))


def articles_picked_together(spark: SparkSession, folder: str, least_orders: int = 5) -> DataFrame:
    """Pairs of articles that often share an order, so that they can be stored close together."""
    return pairs.picked_together(current_picks(spark, folder), least_orders)


def update_daily_profile(spark: SparkSession, state: str, deliveries: DataFrame, batch_id: int) -> None:
    """Merge deliveries and renew the stored summaries of the days that they touch.

    ``batch_id`` grows with each call; a call that was stopped is repeated with the same number.
    """
    days, current = pick_streams.merge_by_day(spark, state, deliveries, batch_id)
    pick_streams.replace_days(profile.daily_summaries(current, "_day"), days, f"{state}/summaries")


def read_daily_profile(spark: SparkSession, state: str, first: date | None = None, last: date | None = None) -> DataFrame:
    """The profile of all picks that start from ``first`` to ``last``, from stored summaries only."""
    summaries = spark.read.parquet(f"{state}/summaries").where(F.col("column_name").isNotNull())
    for bound, inside in ((first, F.col("_day") >= F.lit(first)), (last, F.col("_day") <= F.lit(last))):
        summaries = summaries if bound is None else summaries.where(inside)
    return profile.profile_days(summaries)


def profile_date_range(spark: SparkSession, folder: str, first: date | None = None, last: date | None = None) -> DataFrame:
    """Summarise all deliveries by day, then profile a range of days."""
    state = new_work_dir(spark, "daily_profile")
    update_daily_profile(spark, state, tables.pick_log(spark, folder), 0)
    return read_daily_profile(spark, state, first, last)
