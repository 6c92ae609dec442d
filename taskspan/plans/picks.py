"""Jobs over the pick log: ingest, current table, enrichment and summaries.

Each job takes a session and the folder holding the tables and returns a
DataFrame; jobs whose purpose is a stored table write it first and return
what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskspan import schema as S
from taskspan import tables
from taskspan.operators import cleaning, enrich, summaries
from taskspan.operators.upsert import DELIVERY_ORDER
from taskspan.plans.inputs import current_picks, current_picks_in_year, enriched_picks
from taskspan.session import new_work_dir
from taskspan.sources.keyed_table import KeyedTable


def _write_and_read(spark: SparkSession, df: DataFrame, name: str, output: str | None) -> DataFrame:
    path = output or new_work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ingest_pick_log(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Clean the landed pick log into the cleaned pick table and store it."""
    return _write_and_read(spark, cleaning.clean_picks(tables.pick_log(spark, folder)), "cleaned_picks", output)


def upsert_reexported_picks(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Merge all deliveries into the stored table ``output`` and return its one current, cleaned row per pick id."""
    table = KeyedTable(spark, output or new_work_dir(spark, "current_picks"), (S.PICK_ID,), DELIVERY_ORDER)
    table.merge(tables.pick_log(spark, folder).drop(S.UNNAMED))
    return cleaning.clean_picks(table.read())


def enrich_picks_2020(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Enriched 2020 picks, stored."""
    return _write_and_read(spark, enriched_picks(spark, folder), "enriched_picks", output)


def median_seconds_by_box_type(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.median_by_category_head_tail(enriched_picks(spark, folder), S.BOX_TYPE)


def data_quality_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.data_quality_by_file(tables.pick_log(spark, folder))


def masked_id_counts(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.masked_id_counts(enriched_picks(spark, folder))


def category_shares(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.category_shares(enriched_picks(spark, folder))


def segment_category_shares(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.segment_category_shares(enriched_picks(spark, folder))


def duration_density_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.duration_density_by_day(enriched_picks(spark, folder))


def distinct_pick_dates(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.distinct_pick_dates(enriched_picks(spark, folder))


def describe_duration(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.describe_column(enriched_picks(spark, folder))


def whole_second_counts(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.whole_second_counts(enriched_picks(spark, folder))


def duration_bucket_counts(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.duration_bucket_counts(enriched_picks(spark, folder))


def group_median_head_tail(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.group_median_head_tail(enriched_picks(spark, folder))


def group_mean_head_tail(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.group_mean_head_tail(enriched_picks(spark, folder))


def slowest_picks(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.slowest_picks(enriched_picks(spark, folder))


def daily_pick_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.daily_pick_kpis(current_picks(spark, folder))


def tour_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.tour_summary(current_picks(spark, folder))


def order_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.order_summary(current_picks(spark, folder))


def article_duration_profile(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.article_duration_profile(current_picks_in_year(spark, folder))


def hourly_throughput_by_box_type(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.hourly_throughput_by_box_type(current_picks(spark, folder))


def monthly_duration_by_box_type(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.monthly_duration_by_box_type(current_picks(spark, folder))


def pick_sequence_in_order(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.pick_sequence_in_order(enriched_picks(spark, folder))


def top_frequent_ids(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.top_frequent_ids(enriched_picks(spark, folder))


def rounded_model_inputs(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.rounded_volume_weight_features(enriched_picks(spark, folder))


def clean_csv_roundtrip(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the current picks as CSV into a new folder and read them back with the declared schema."""
    from taskspan.sources.clean_table import read_clean_csv, write_clean_csv

    path = output or new_work_dir(spark, "clean_csv")
    write_clean_csv(current_picks(spark, folder), path)
    return read_clean_csv(spark, path)


def partitioned_clean_table(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Store the current picks partitioned by start year and month and read them back."""
    from taskspan.sources.clean_table import read_partitioned, write_partitioned

    path = output or new_work_dir(spark, "partitioned_picks")
    write_partitioned(current_picks(spark, folder), path)
    return read_partitioned(spark, path)


APPROX_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_median_by_box_type(spark: SparkSession, folder: str) -> DataFrame:
    """Median pick time per box type from mergeable quantile summaries (no equal-median dropping)."""
    return summaries.approx_median_by_category(enriched_picks(spark, folder), S.BOX_TYPE)


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Pick time quantiles of all 2020 picks in one bounded-memory aggregation pass."""
    return summaries.approx_quantile_table(enriched_picks(spark, folder), S.TARGET, APPROX_QUANTILES)


def approx_distinct_articles_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct articles per start day from HyperLogLog++ sketches."""
    return summaries.approx_distinct_by_day(current_picks(spark, folder), S.ARTICLE_ID)


def approx_quantiles_by_article(spark: SparkSession, folder: str) -> DataFrame:
    """Typical and slow pick time of every article, from mergeable summaries of bounded size.

    Ranks are off by at most one in 2,000 of an article's picks.
    """
    picks = current_picks_in_year(spark, folder).where(F.col(S.ARTICLE_ID).isNotNull())
    found = picks.groupBy(S.ARTICLE_ID).agg(F.count(F.lit(1)).alias("n_picks"), F.percentile_approx(S.TARGET, [0.5, 0.9], 2000).alias("_q"))
    return found.select(S.ARTICLE_ID, "n_picks", F.col("_q")[0].alias("median_seconds"), F.col("_q")[1].alias("p90_seconds"))
