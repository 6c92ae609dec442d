"""The shared inputs of the jobs: cleaned, current and enriched pick tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taskspan import schema as S
from taskspan import tables
from taskspan.operators.cleaning import clean_picks
from taskspan.operators.enrich import enrich_picks, restrict_to_year
from taskspan.operators.upsert import upsert_picks

ANALYSIS_YEAR = 2020


def cleaned_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered row that passes cleaning (duplicates kept as delivered)."""
    return clean_picks(tables.pick_log(spark, folder))


def current_picks(spark: SparkSession, folder: str) -> DataFrame:
    """One current, cleaned row per pick id."""
    return upsert_picks(tables.pick_log(spark, folder))


def current_picks_in_year(spark: SparkSession, folder: str, year: int = ANALYSIS_YEAR) -> DataFrame:
    return restrict_to_year(current_picks(spark, folder), year)


def enriched_picks(spark: SparkSession, folder: str, year: int = ANALYSIS_YEAR) -> DataFrame:
    """Current picks of one year with frequencies, masked rare ids and the product."""
    return enrich_picks(current_picks_in_year(spark, folder, year).drop(S.DIFF, S.DIFF_MICROS, S.TARGET))
