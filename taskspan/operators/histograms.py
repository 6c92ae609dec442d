"""Histogram tables: edges, fixed-width bins and ten equal bins over a column's range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskspan.operators.ranking import with_one_row


def _range(df: DataFrame, x: str) -> DataFrame:
    """One row (lo, hi) over non-null x; no row when x has no value."""
    return df.agg(F.min(x).cast("double").alias("lo"), F.max(x).cast("double").alias("hi")).where(F.col("lo").isNotNull())


def histogram_edges(df: DataFrame, x: str, width: float = 1.0) -> DataFrame:
    """Edges lo + i * w for i = 0 .. floor((hi - lo) / w) + 1."""
    r = _range(df, x)
    last = F.floor((F.col("hi") - F.col("lo")) / F.lit(float(width))) + 1
    return r.select(F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("i"), "lo") \
        .select(F.col("i").cast("int").alias("i"), (F.col("lo") + F.col("i") * F.lit(float(width))).alias("edge"))


def histogram_fixed_width(df: DataFrame, x: str, width: float = 1.0) -> DataFrame:
    """Counts in left-closed bins [lo + i w, lo + (i + 1) w), empty bins included."""
    w = F.lit(float(width))
    r = _range(df, x)
    bins = r.select(F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("hi") - F.col("lo")) / w))).alias("bin"), "lo") \
        .select(F.col("bin").cast("int").alias("bin"), (F.col("lo") + F.col("bin") * w).alias("lo"),
                (F.col("lo") + (F.col("bin") + 1) * w).alias("hi"))
    vals = with_one_row(df.select(F.col(x).cast("double").alias("_v")).where(F.col("_v").isNotNull()), r.select("lo"))
    counts = vals.groupBy(F.floor((F.col("_v") - F.col("lo")) / w).cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    return bins.join(counts, "bin", "left").select("bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def histogram_equal_bins(df: DataFrame, x: str, bins: int = 10) -> DataFrame:
    """``bins`` equal bins from min to max, the last closed; a constant column is widened by 0.5 each side."""
    r = _range(df, x)
    same = F.col("lo") == F.col("hi")
    r = r.select(F.when(same, F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
                 F.when(same, F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"))
    r = r.withColumn("s", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    table = r.select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "lo", "s") \
        .select("bin", (F.col("lo") + (F.col("bin") - 1) * F.col("s")).alias("bin_lo"),
                (F.col("lo") + F.col("bin") * F.col("s")).alias("bin_hi"))
    vals = with_one_row(df.select(F.col(x).cast("double").alias("_v")).where(F.col("_v").isNotNull()), r)
    b = F.least(F.lit(bins).cast("long"), F.floor((F.col("_v") - F.col("lo")) / F.col("s")) + 1).cast("int")
    counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    return table.join(counts, "bin", "left").select("bin", "bin_lo", "bin_hi",
                                                    F.coalesce("n", F.lit(0)).cast("long").alias("n"))
