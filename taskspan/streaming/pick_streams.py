"""Streaming jobs over pick log deliveries and forecasts.

Sources are folders where delivery files land (any grouping, any order);
each job is a Structured Streaming query whose progress lives in its
checkpoint folder, so a stopped job resumes where it left off.  The work of
each micro-batch is a merge into a keyed table followed by a refresh of what
depends on the touched keys.  A batch that is replayed after a stop changes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taskspan import schema as S
from taskspan.operators import metrics
from taskspan.operators.cleaning import clean_picks
from taskspan.operators.upsert import DELIVERY_ORDER
from taskspan.sources.keyed_table import KeyedTable

ALERT_COLUMNS = (S.PICK_ID, S.START, S.TARGET, S.TOUR_ID, S.BOX_TYPE, S.EXPORTED_AT)


def _stream(spark: SparkSession, source: str, schema, max_files: int | None):
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _start(df: DataFrame, fn, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def deliveries_table(spark: SparkSession, path: str) -> KeyedTable:
    """The winning delivery per pick, as delivered."""
    return KeyedTable(spark, path, (S.PICK_ID,), DELIVERY_ORDER)


def current_from_state(spark: SparkSession, state: str, wanted: DataFrame | None = None) -> DataFrame:
    """The cleaned current pick table from the stored deliveries, or its rows of the ``wanted`` pick ids."""
    return clean_picks(deliveries_table(spark, state).read(wanted))


def upsert_stream(spark: SparkSession, source: str, schema, state: str, checkpoint: str,
                  max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Merge each batch of deliveries into the stored deliveries by pick id.

    The table keeps the winning delivery per pick even when it fails
    cleaning, so a later invalid delivery removes the pick and an older one
    arriving late cannot bring it back.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        deliveries_table(spark, state).merge(batch.drop(S.UNNAMED))
    return _start(_stream(spark, source, schema, max_files), merge, checkpoint, available_now)


def _hour_of(stamp: str) -> Column:
    """The stamp cut to its hour, whatever the session's time zone."""
    return F.expr(f"{stamp} - make_dt_interval(0, 0, minute({stamp}), extract(second from {stamp}))")


def hourly_box_stats(picks: DataFrame) -> DataFrame:
    rows = picks.where(F.col(S.BOX_TYPE).isNotNull())
    return rows.groupBy(_hour_of(S.START).alias("hour_start"), S.BOX_TYPE).agg(
        F.count(F.lit(1)).alias("n_picks"), F.avg(S.TARGET).alias("mean_seconds"), F.max(S.TARGET).alias("max_seconds"))


def merge_by_day(spark: SparkSession, state: str, deliveries: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Merge deliveries into the tables below ``state``; return the days (``_day``) whose picks changed, and these days' current picks.

    One table holds the winning deliveries, a second one the cleaned picks by day.  A batch
    changes only its own picks there: where they were before, which is stored ahead of the
    merge, and where they are now.  Other history is not read.  A batch that is merged again after a stop gives the same.
    """
    by_day = KeyedTable(spark, f"{state}/by_day", ("_day", S.PICK_ID), ("_batch",), blocks="_day")
    place, day = f"_day date, {S.PICK_ID} long", F.to_date(S.START).alias("_day")
    table, before = deliveries_table(spark, state), f"{state}/days_before/batch={batch_id}"
    rows = deliveries.drop(S.UNNAMED).persist()
    try:
        picks = rows.select(S.PICK_ID).distinct()
        if not table.holds(batch_id):
            known = table.read(picks)
            old = spark.createDataFrame([], place) if known is None else clean_picks(known).select(day, S.PICK_ID)
            old.write.mode("overwrite").parquet(before)
            table.merge(rows, tag=batch_id)
        now = current_from_state(spark, state, picks).select(day, *S.PICK_COLUMNS, S.START, S.TARGET)
        left = spark.read.schema(place).parquet(before).join(now, ["_day", S.PICK_ID], "left_anti")  # rows without a start: no longer on that day
        changes = now.unionByName(left, allowMissingColumns=True).withColumn("_batch", F.lit(batch_id).cast("long")).checkpoint()
        by_day.merge(changes, tag=batch_id)
    finally:
        rows.unpersist()
    days = changes.select("_day").distinct()
    return days, by_day.read(days).where(F.col(S.START).isNotNull()).drop("_batch")


def replace_days(rows: DataFrame, days: DataFrame, path: str) -> None:
    """Replace the partitions of ``days`` in a table stored by ``_day``.

    Each day gets an empty row too, so that one without rows is still replaced.
    """
    rows.unionByName(days, allowMissingColumns=True).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_day").parquet(path)


def hourly_stats_stream(spark: SparkSession, source: str, schema, state: str, stats: str, checkpoint: str,
                        max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep hourly box-type stats current, late deliveries and corrections included.

    Each batch sums up again the days that it touches, and only their partitions of the stats are replaced.
    """
    def refresh(batch: DataFrame, batch_id: int) -> None:
        days, current = merge_by_day(spark, state, batch, batch_id)
        replace_days(hourly_box_stats(current).withColumn("_day", F.to_date("hour_start")), days, stats)
    return _start(_stream(spark, source, schema, max_files), refresh, checkpoint, available_now)


def read_hourly_stats(spark: SparkSession, stats: str) -> DataFrame:
    """The hourly stats kept by :func:`hourly_stats_stream`, without the per-day marker rows."""
    return spark.read.parquet(stats).where(F.col("hour_start").isNotNull()).drop("_day")


def long_pick_alerts_stream(spark: SparkSession, source: str, schema, alerts: str, checkpoint: str,
                            threshold: float = 600.0, max_files: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Keep one alert per pick of which a cleaned delivery took longer than ``threshold`` seconds.

    The alert shows the earliest such delivery (by export time, then file
    name), however deliveries are spread over batches.  Read alerts with :func:`read_alerts`.
    """
    def emit(batch: DataFrame, batch_id: int) -> None:
        long = clean_picks(batch).where(F.col(S.TARGET) > threshold)
        alerts_table(spark, alerts).merge(long.select(*ALERT_COLUMNS, S.SOURCE_FILE))
    return _start(_stream(spark, source, schema, max_files), emit, checkpoint, available_now)


def alerts_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, (S.PICK_ID,), DELIVERY_ORDER, earliest=True)


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """The alerts kept by :func:`long_pick_alerts_stream`."""
    return alerts_table(spark, alerts).read().select(*ALERT_COLUMNS)


SWEEP_MARGINS = (1.0, 1.5, 2.0)


def scored_forecasts_table(spark: SparkSession, state: str) -> KeyedTable:
    """The latest forecast per pick and model version, with the pick's time."""
    return KeyedTable(spark, f"{state}/forecasts", (S.PICK_ID, "model_version"), ("created_at", "forecast_id"))


def forecast_accuracy_stream(spark: SparkSession, source: str, schema, picks: DataFrame, state: str,
                             checkpoint: str, max_files: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Merge delivered forecasts by (pick, model version) and keep what their scores are made of.

    Each batch stores the sums of the pairs that it brings less those of the pairs that
    it replaces, and reads no others.  Read the scores with :func:`read_forecast_accuracy`.
    """
    keys = [S.PICK_ID, "model_version"]

    def pairs(rows: DataFrame) -> DataFrame:
        return metrics.usable_pairs(rows.where(F.col(metrics.T_COL).isNotNull()).withColumnRenamed("predicted_seconds", metrics.P_COL))

    def update(batch: DataFrame, batch_id: int) -> None:
        table, replaced = scored_forecasts_table(spark, state), f"{state}/replaced/batch={batch_id}"
        rows = batch.join(picks.select(S.PICK_ID, F.col(S.TARGET).alias(metrics.T_COL)), S.PICK_ID, "left").persist()
        try:
            wanted = rows.select(*keys).distinct()
            if not table.holds(batch_id):
                old = table.read(wanted)
                (rows.limit(0) if old is None else old).write.mode("overwrite").parquet(replaced)
                table.merge(rows, tag=batch_id)
            new = metrics.score_sums(pairs(table.read(wanted)), ["model_version"], SWEEP_MARGINS)
            old = metrics.score_sums(pairs(spark.read.schema(rows.schema).parquet(replaced)), ["model_version"], SWEEP_MARGINS)
            less = old.select("model_version", *((-F.col(name)).alias(name) for name in old.columns if name != "model_version"))
            new.unionByName(less).coalesce(1).write.mode("overwrite").parquet(f"{state}/sums/batch={batch_id}")
        finally:
            rows.unpersist()
    return _start(_stream(spark, source, schema, max_files), update, checkpoint, available_now)


def read_forecast_accuracy(spark: SparkSession, state: str) -> DataFrame:
    """The score sweep of all forecasts so far: accuracies and ``mape`` from the stored sums, ``medape`` from the pairs."""
    sums = metrics.scores_of_sums(spark.read.parquet(f"{state}/sums").drop("batch"), ["model_version"], SWEEP_MARGINS)
    pairs = metrics.usable_pairs(scored_forecasts_table(spark, state).read().where(F.col(metrics.T_COL).isNotNull()).withColumnRenamed("predicted_seconds", metrics.P_COL))
    median = metrics.medape(pairs, ["model_version"]).select(
        "model_version", F.lit("medape").alias("metric"), F.lit(None).cast("double").alias("margin"), F.col("medape").alias("value"), "n_pairs")
    return sums.unionByName(median)
