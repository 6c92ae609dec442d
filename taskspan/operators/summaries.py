"""Keyed summaries of pick durations: the tables behind charts and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskspan import schema as S
from taskspan.functions.durations import duration_micros, month_start, round_half_even, truncate_to_long
from taskspan.operators.quantiles import group_quantiles
from taskspan.operators.ranking import (drop_repeated_values, head_tail_keys, row_number_within, with_one_row,
                                        with_one_row_left)

HEAD_TAIL = 10
DEFAULT_MEDIAN_COLUMNS = [S.QUANTITY, S.TOUR_ID, S.VOLUME, S.WEIGHT, S.PRODUCT, S.SLOT]
ROUNDED_FIRST = (S.VOLUME, S.WEIGHT)


def median_by_category_head_tail(df: DataFrame, category: str = S.BOX_TYPE, target: str = S.TARGET,
                                 n: int = HEAD_TAIL) -> DataFrame:
    """Exact median target per non-null category, head and tail by key, repeated medians dropped."""
    rows = df.where(F.col(category).isNotNull())
    keep = head_tail_keys(rows, category, n)
    chosen = rows.join(F.broadcast(keep), category, "left_semi")
    med = group_quantiles(chosen, [category], target, {"median_seconds": 0.5}, count_name="n_picks")
    med = med.withColumn("_all", F.lit(0))
    return drop_repeated_values(med, ["_all"], category, "median_seconds").drop("_all") \
        .select(category, "n_picks", "median_seconds")


def _feature_values(df: DataFrame, columns: list[str], target: str) -> DataFrame:
    """Unpivot chosen feature columns to (group_column, group_value double, target)."""
    exprs = []
    for c in columns:
        v = round_half_even(F.col(c).cast("double")) if c in ROUNDED_FIRST else F.col(c).cast("double")
        exprs.append(F.struct(F.lit(c).alias("group_column"), v.alias("group_value")))
    return df.select(F.explode(F.array(*exprs)).alias("_f"), F.col(target).alias("_t")) \
        .select("_f.group_column", "_f.group_value", "_t").where(F.col("group_value").isNotNull())


def _head_tail_per_column(values: DataFrame, columns: list[str], n: int) -> DataFrame:
    return head_tail_keys(values, "group_value", n, groups=["group_column"])


def group_median_head_tail(df: DataFrame, columns: list[str] | None = None, target: str = S.TARGET,
                           n: int = HEAD_TAIL) -> DataFrame:
    """Median target per value of each chosen feature, keeping the lowest and highest values.

    The head and tail values of each column are found first (distributed
    top-k over distinct values), so medians are computed for at most 2n
    groups per column.
    """
    columns = columns or DEFAULT_MEDIAN_COLUMNS
    values = _feature_values(df, columns, target)
    keys = _head_tail_per_column(values, columns, n)
    chosen = values.join(F.broadcast(keys), ["group_column", "group_value"], "left_semi")
    med = group_quantiles(chosen, ["group_column", "group_value"], "_t", {"median_seconds": 0.5},
                          count_name="n_picks")
    return drop_repeated_values(med, ["group_column"], "group_value", "median_seconds") \
        .select("group_column", "group_value", "n_picks", "median_seconds")


def group_mean_head_tail(df: DataFrame, columns: list[str] | None = None, target: str = S.TARGET,
                         n: int = HEAD_TAIL) -> DataFrame:
    """Mean target per value of chosen features, head and tail, equal means dropped.

    Means are compared exactly: the target is summed as a decimal with six
    places (pick times are whole microseconds), and two groups are equal when
    ``sum_a * n_b == sum_b * n_a``.
    """
    columns = columns or [S.WEIGHT]
    values = _feature_values(df, columns, target)
    keys = _head_tail_per_column(values, columns, n)
    chosen = values.join(F.broadcast(keys), ["group_column", "group_value"], "left_semi")
    agg = chosen.groupBy("group_column", "group_value").agg(
        F.count(F.lit(1)).alias("n_picks"),
        F.avg("_t").alias("mean_seconds"),
        F.sum(F.col("_t").cast("decimal(24,6)")).alias("_sum"),
    )
    w = Window.partitionBy("group_column").orderBy("group_value").rowsBetween(Window.unboundedPreceding, -1)
    earlier = agg.withColumn("_prev", F.collect_list(F.struct(F.col("_sum").alias("s"), F.col("n_picks").alias("c"))).over(w))
    same = F.exists("_prev", lambda p: (p["s"].cast("decimal(38,6)") * F.col("n_picks"))
                    == (F.col("_sum").cast("decimal(38,6)") * p["c"]))
    return earlier.where(~same).select("group_column", "group_value", "n_picks", "mean_seconds")


def category_shares(df: DataFrame, category: str = S.BOX_TYPE) -> DataFrame:
    """Count, percent and total per non-null category, ranked by count then value."""
    rows = df.where(F.col(category).isNotNull())
    counts = rows.groupBy(F.col(category).alias("category")).agg(F.count(F.lit(1)).alias("n"))
    total = rows.agg(F.count(F.lit(1)).alias("total"))
    out = with_one_row(counts, total)
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("category").asc()))
    return out.select("category", "n", (F.lit(100.0) * F.col("n") / F.col("total")).alias("percent"), "total",
                      rank.alias("rank"))


def segment_category_shares(df: DataFrame, category: str = S.BOX_TYPE, segment: str = S.SLOT) -> DataFrame:
    """Category shares inside each non-null segment, with true counts."""
    rows = df.where(F.col(category).isNotNull() & F.col(segment).isNotNull())
    counts = rows.groupBy(F.col(segment).alias("segment"), F.col(category).alias("category")) \
        .agg(F.count(F.lit(1)).alias("n"))
    seg = Window.partitionBy("segment")
    out = counts.withColumn("segment_total", F.sum("n").over(seg))
    rank = F.row_number().over(seg.orderBy(F.col("n").desc(), F.col("category").asc()))
    return out.select("segment", "category", "n", "segment_total",
                      (F.lit(100.0) * F.col("n") / F.col("segment_total")).alias("percent"), rank.alias("rank"))


def duration_density_by_day(df: DataFrame, width: float = 10.0, target: str = S.TARGET) -> DataFrame:
    band = F.floor(F.col(target) / F.lit(float(width)))
    out = df.groupBy(F.to_date(S.START).alias("day"), band.alias("band")).agg(F.count(F.lit(1)).alias("n_picks"))
    return out.select("day", "band", (F.col("band") * F.lit(float(width))).alias("band_lo"), "n_picks")


def distinct_pick_dates(df: DataFrame) -> DataFrame:
    """Distinct start dates with their 1-based index (one row per day; at most a few thousand)."""
    days = df.groupBy(F.to_date(S.START).alias("day")).agg(F.count(F.lit(1)).alias("n_picks"))
    return days.select("day", F.row_number().over(Window.orderBy("day")).alias("day_index"), "n_picks")


def describe_column(df: DataFrame, column: str = S.TARGET) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of one column."""
    x = F.col(column)
    moments = df.agg(F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
                     F.min(x).alias("min"), F.max(x).alias("max"))
    quart = group_quantiles(df, [], column, {"q25": 0.25, "q50": 0.5, "q75": 0.75}).drop("n")
    out = with_one_row_left(moments, quart)
    return out.select("count", "mean", F.when(~F.isnan("std"), F.col("std")).alias("std"),
                      "min", "q25", "q50", "q75", "max")


def whole_second_counts(df: DataFrame, target: str = S.TARGET) -> DataFrame:
    counts = df.groupBy(truncate_to_long(target).alias("whole_seconds")).agg(F.count(F.lit(1)).alias("n_picks"))
    rank = F.row_number().over(Window.orderBy(F.col("n_picks").desc(), F.col("whole_seconds").asc()))
    return counts.select("whole_seconds", "n_picks", rank.alias("rank"))


BUCKET_EDGES = [0.0, 2.0, 3.0, 4.0, 6.0, 9.0, 13.0, 20.0, 60.0, 600.0]


def duration_bucket_counts(df: DataFrame, target: str = S.TARGET, edges: list[float] | None = None) -> DataFrame:
    """Counts in right-closed buckets (lo, hi] of fixed edges plus (600, M], M = floor(max / 10) * 10."""
    edges = edges or BUCKET_EDGES
    top = df.agg(F.floor(F.max(target) / 10).cast("double").alias("_m"))
    top = top.withColumn("_m", F.col("_m") * 10)
    fixed = F.array(*[F.lit(e) for e in edges])
    bounds = top.select(F.when(F.col("_m") > edges[-1], F.concat(fixed, F.array(F.col("_m")))).otherwise(fixed)
                        .alias("_edges"))
    buckets = bounds.select(F.posexplode("_edges").alias("_i", "hi"), "_edges").where(F.col("_i") > 0) \
        .select(F.col("_i").cast("int").alias("bucket"), F.element_at("_edges", F.col("_i")).alias("lo"), "hi")
    rows = with_one_row(df.select(F.col(target).alias("_t")), bounds)
    # 1-based bucket index: the first edge at or above the value, for values in (edges[0], top edge]
    idx = F.array_position(F.transform("_edges", lambda e: e >= F.col("_t")), True) - 1
    inside = (F.col("_t") > F.lit(edges[0])) & (F.col("_t") <= F.element_at("_edges", -1))
    counted = rows.where(inside).groupBy(idx.cast("int").alias("bucket")).agg(F.count(F.lit(1)).alias("n_picks"))
    out = buckets.join(F.broadcast(counted), "bucket", "left")
    return out.select("bucket", "lo", "hi", F.coalesce("n_picks", F.lit(0)).cast("long").alias("n_picks"))


def masked_id_counts(df: DataFrame) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(S.ORDER_ID) == -1).alias("masked_orders"),
        F.count_if(F.col(S.ARTICLE_ID) == -1).alias("masked_articles"),
        F.count_if(F.col(S.TOUR_ID) == -1).alias("masked_tours"),
    )


def slowest_picks(df: DataFrame, k: int = 100, target: str = S.TARGET) -> DataFrame:
    top = df.orderBy(F.col(target).desc(), F.col(S.PICK_ID).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col(target).desc(), F.col(S.PICK_ID).asc()))
    return top.select(rank.alias("rank"), S.PICK_ID, target, S.BOX_TYPE, S.QUANTITY, S.TOUR_ID, S.START)


def daily_pick_kpis(df: DataFrame, target: str = S.TARGET) -> DataFrame:
    rows = df.withColumn("day", F.to_date(S.START))
    agg = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_picks"),
        F.count_distinct(S.ORDER_ID).alias("n_orders"),
        F.count_distinct(S.TOUR_ID).alias("n_tours"),
        F.avg(target).alias("mean_seconds"),
        (F.lit(100.0) * F.count_if(F.col(target) > 60) / F.count(F.lit(1))).alias("share_over_60"),
    )
    q = group_quantiles(rows, ["day"], target, {"median_seconds": 0.5, "p90_seconds": 0.9}).drop("n")
    return agg.join(q, "day", "left").select("day", "n_picks", "n_orders", "n_tours", "mean_seconds",
                                             "median_seconds", "p90_seconds", "share_over_60")


def tour_summary(df: DataFrame, target: str = S.TARGET) -> DataFrame:
    agg = df.where(F.col(S.TOUR_ID).isNotNull()).groupBy(S.TOUR_ID).agg(
        F.count(F.lit(1)).alias("n_picks"),
        F.count_distinct(S.ORDER_ID).alias("n_orders"),
        F.min(S.START).alias("first_start"),
        F.max(S.END).alias("last_end"),
        F.sum(target).alias("busy_seconds"),
    )
    span = duration_micros("first_start", "last_end") / F.lit(1_000_000.0)
    return agg.select(S.TOUR_ID, "n_picks", "n_orders", "first_start", "last_end", span.alias("span_seconds"),
                      "busy_seconds",
                      F.when(span != 0, F.col("busy_seconds") / span).alias("busy_share"))


def order_summary(df: DataFrame, target: str = S.TARGET) -> DataFrame:
    return df.where(F.col(S.ORDER_ID).isNotNull()).groupBy(S.ORDER_ID).agg(
        F.count(F.lit(1)).alias("n_picks"),
        F.count_distinct(S.ARTICLE_ID).alias("n_articles"),
        F.sum(S.QUANTITY).alias("total_quantity"),
        F.sum(F.col(S.WEIGHT) * F.col(S.QUANTITY)).alias("total_weight"),
        F.min(S.START).alias("first_start"),
        F.max(S.END).alias("last_end"),
        F.sum(target).alias("busy_seconds"),
    )


def article_duration_profile(df: DataFrame, min_picks: int = 50, target: str = S.TARGET) -> DataFrame:
    """Median and p90 pick time per article with more than ``min_picks`` rows.

    Articles are many, so the ranks to select are joined with a shuffle rather
    than broadcast; the hot article is split across partitions by the sort.
    """
    rows = df.where(F.col(S.ARTICLE_ID).isNotNull())
    agg = rows.groupBy(S.ARTICLE_ID).agg(F.count(F.lit(1)).alias("n_picks"), F.avg(S.QUANTITY).alias("mean_to_pick"))
    frequent = agg.where(F.col("n_picks") > min_picks)
    chosen = rows.join(frequent.select(S.ARTICLE_ID), S.ARTICLE_ID, "left_semi")
    q = group_quantiles(chosen, [S.ARTICLE_ID], target, {"median_seconds": 0.5, "p90_seconds": 0.9}).drop("n")
    return frequent.join(q, S.ARTICLE_ID).select(S.ARTICLE_ID, "n_picks", "median_seconds", "p90_seconds",
                                                 "mean_to_pick")


def hourly_throughput_by_box_type(df: DataFrame, target: str = S.TARGET) -> DataFrame:
    rows = df.where(F.col(S.BOX_TYPE).isNotNull()).withColumn("hour", F.hour(S.START))
    q = group_quantiles(rows, ["hour", S.BOX_TYPE], target, {"median_seconds": 0.5}, count_name="n_picks")
    return q.select("hour", S.BOX_TYPE, "n_picks", "median_seconds")


def monthly_duration_by_box_type(df: DataFrame, target: str = S.TARGET) -> DataFrame:
    rows = df.where(F.col(S.BOX_TYPE).isNotNull()).withColumn("month", month_start(S.START))
    agg = rows.groupBy("month", S.BOX_TYPE).agg(F.count(F.lit(1)).alias("n_picks"), F.avg(target).alias("mean_seconds"))
    q = group_quantiles(rows, ["month", S.BOX_TYPE], target, {"median_seconds": 0.5}).drop("n")
    return agg.join(q, ["month", S.BOX_TYPE], "left").select("month", S.BOX_TYPE, "n_picks", "mean_seconds",
                                                             "median_seconds")


def pick_sequence_in_order(df: DataFrame) -> DataFrame:
    """Number each order's picks by start time (ties by pick id); masked orders get -1.

    Masked orders (-1) form one huge group and are kept out of the numbering;
    an order that is very large on its own is split across tasks.
    """
    masked = df.where(F.col(S.ORDER_ID) == -1).select(S.PICK_ID, S.ORDER_ID, F.lit(-1).cast("long")
                                                      .alias("pick_id_serial_number"))
    real = df.where(F.col(S.ORDER_ID) != -1).select(S.PICK_ID, S.ORDER_ID, S.START)
    numbered = row_number_within(real, [S.ORDER_ID], [S.START, S.PICK_ID], "pick_id_serial_number")
    return numbered.select(S.PICK_ID, S.ORDER_ID, "pick_id_serial_number").unionByName(masked)


def top_frequent_ids(df: DataFrame, k: int = 100) -> DataFrame:
    """Keep the k most frequent article and tour ids, mapping all others to -1."""
    def top(key: str, amount: str) -> DataFrame:
        scores = df.groupBy(key).agg(F.min(amount).alias("_score"))
        return scores.orderBy(F.col("_score").desc(), F.col(key).asc()).limit(k).select(key, F.lit(True).alias(f"_top_{key}"))

    out = df.select(S.PICK_ID, S.ARTICLE_ID, S.TOUR_ID)
    out = out.join(F.broadcast(top(S.ARTICLE_ID, S.ARTICLE_COUNT)), S.ARTICLE_ID, "left")
    out = out.join(F.broadcast(top(S.TOUR_ID, S.TOUR_COUNT)), S.TOUR_ID, "left")
    minus = F.lit(-1).cast("long")
    return out.select(S.PICK_ID,
                      F.when(F.col(f"_top_{S.ARTICLE_ID}"), F.col(S.ARTICLE_ID)).otherwise(minus).alias("top_art_id"),
                      F.when(F.col(f"_top_{S.TOUR_ID}"), F.col(S.TOUR_ID)).otherwise(minus).alias("top_tour_id"))


APPROX_ACCURACY = 10_000
DISTINCT_RSD = 0.01


def approx_median_by_category(df: DataFrame, category: str = S.BOX_TYPE, target: str = S.TARGET,
                              n: int = HEAD_TAIL, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate median per non-null category, head and tail by key, with exact counts.

    Each group keeps a Greenwald-Khanna summary (rank error at most
    n / accuracy); summaries are built per map task and merged, so memory does
    not grow with a group's size.  The median is a value of the group.
    """
    rows = df.where(F.col(category).isNotNull())
    keep = head_tail_keys(rows, category, n)
    chosen = rows.join(F.broadcast(keep), category, "left_semi")
    return chosen.groupBy(category).agg(
        F.count(F.lit(1)).alias("n_picks"),
        F.percentile_approx(F.col(target), 0.5, accuracy).alias("median_seconds"))


def approx_quantile_table(df: DataFrame, column: str = S.TARGET, probs: tuple[float, ...] = (0.5,),
                          accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """One row (q, value) per probability from a single summary; values rise with q."""
    qs = [float(q) for q in probs]
    agg = df.where(F.col(column).isNotNull()).agg(F.percentile_approx(F.col(column), qs, accuracy).alias("_v"))
    rows = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("value"))
    return agg.where(F.col("_v").isNotNull()).select(F.inline(rows))


def approx_distinct_by_day(df: DataFrame, key: str = S.ARTICLE_ID, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact rows and approximate distinct keys per start day (HyperLogLog++, relative std error ``rsd``)."""
    rows = df.where(F.col(key).isNotNull())
    return rows.groupBy(F.to_date(S.START).alias("day")).agg(
        F.count(F.lit(1)).alias("n_picks"), F.approx_count_distinct(key, rsd).alias("approx_articles"))
