"""Audits of the delivered pick log: re-deliveries, lateness, box type spellings."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from taskspan import schema as S
from taskspan import tables
from taskspan.functions.durations import duration_micros, month_start, year_start
from taskspan.functions.timestamps import parse_dotted_timestamp

LATE_AFTER_DAYS = 2


def duplicate_delivery_report(log: DataFrame) -> DataFrame:
    """Picks delivered more than once, how many distinct versions and files, and when."""
    row = F.struct(*[F.col(c) for c in log.columns])
    return log.groupBy(S.PICK_ID).agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_distinct(row).alias("distinct_rows"),
        F.count_distinct(S.SOURCE_FILE).alias("files"), F.min(S.EXPORTED_AT).alias("first_exported_at"),
        F.max(S.EXPORTED_AT).alias("last_exported_at")).where(F.col("deliveries") > 1)


def late_deliveries_by_month(log: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per start month: rows, rows exported more than L days after the start, the largest lag, re-delivered rows.

    Re-delivered ids come from a pre-aggregated count per pick id joined
    back (AQE splits a hot id's partition), not from a window.
    """
    repeated = log.groupBy(S.PICK_ID).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1) \
        .select(S.PICK_ID, F.lit(True).alias("_repeated"))
    start = parse_dotted_timestamp(S.START)
    rows = log.select(S.PICK_ID, S.EXPORTED_AT, start.alias("_start")).where(F.col("_start") >= year_start(2001))
    rows = rows.join(repeated, S.PICK_ID, "left")
    lag_hours = duration_micros("_start", S.EXPORTED_AT) / F.lit(3_600_000_000.0)
    return rows.groupBy(month_start("_start").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(lag_hours > late_after_days * 24).alias("n_late"),
        F.max(lag_hours).alias("max_lag_hours"), F.count_if(F.col("_repeated")).alias("n_redelivered"))


@pandas_udf(StringType())
def _fold(text: pd.Series) -> pd.Series:
    """NFC normalisation, trimming and full case folding (applied to distinct spellings only)."""
    return text.map(lambda s: None if s is None else unicodedata.normalize("NFC", unicodedata.normalize("NFC", s).strip().casefold()))


def box_type_level_audit(log: DataFrame, levels: DataFrame) -> DataFrame:
    """Every delivered box type spelling (NULL included), whether it is a known level, and its folded match.

    Spellings are counted first on the JVM; only the distinct spellings and
    the few known levels pass through the folding helper.
    """
    spellings = log.groupBy(S.BOX_TYPE).agg(F.count(F.lit(1)).alias("n_rows"))
    known = levels.select(F.col(S.BOX_TYPE).alias("_level"), _fold(F.col(S.BOX_TYPE)).alias("_folded"))
    out = spellings.join(F.broadcast(known.select("_level").withColumnRenamed("_level", "_known")),
                         F.col(S.BOX_TYPE) == F.col("_known"), "left")
    out = out.withColumn("_key", _fold(F.col(S.BOX_TYPE)))
    out = out.join(F.broadcast(known.select("_folded", F.col("_level").alias("folded_match"))),
                   F.col("_key") == F.col("_folded"), "left")
    return out.select(S.BOX_TYPE, "n_rows", F.col("_known").isNotNull().alias("known"), "folded_match")


def duplicate_delivery_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_delivery_report(tables.pick_log(spark, folder))


def late_deliveries_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_deliveries_by_month(tables.pick_log(spark, folder))


def box_type_level_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return box_type_level_audit(tables.pick_log(spark, folder), tables.cart_box_types(spark, folder))
