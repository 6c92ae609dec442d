"""Column profiles: missing, distinct, zeros, moments, quartiles, top values, duplicate rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, types as T
from pyspark.sql import functions as F

from taskspan import schema as S
from taskspan.operators.quantiles import group_quantiles
from taskspan.operators.ranking import top_k_per_group, with_one_row
from taskspan.session import stored

NOT_PROFILED = [S.PICK_ID, S.START, S.END, S.DIFF, S.SOURCE_FILE, S.EXPORTED_AT]

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def profiled_columns(df: DataFrame, exclude: list[str] | None = None) -> tuple[list[str], list[str]]:
    """(numeric, text) columns of ``df`` after removing ``exclude``."""
    exclude = NOT_PROFILED if exclude is None else exclude
    numeric, text = [], []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        if isinstance(f.dataType, _NUMERIC):
            numeric.append(f.name)
        elif isinstance(f.dataType, T.StringType):
            text.append(f.name)
    return numeric, text


def _long_form(df: DataFrame, numeric: list[str], text: list[str]) -> DataFrame:
    """(column_name, value_num, value_text) per row and column, nulls kept."""
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value_num"),
                      F.lit(None).cast("string").alias("value_text")) for c in numeric]
    cells += [F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("double").alias("value_num"),
                       F.col(c).alias("value_text")) for c in text]
    return df.select(F.inline(F.array(*cells)))


def profile_columns(df: DataFrame, exclude: list[str] | None = None) -> DataFrame:
    """One row per column of ``df``; its profiled columns are stored once, since every measure reads them."""
    numeric, text = profiled_columns(df, exclude)
    rows = stored(df.select(*numeric, *text), "profile")
    cells = _long_form(rows, numeric, text)
    v = F.col("value_num")
    present = F.col("value_num").isNotNull() | F.col("value_text").isNotNull()
    n = F.count(v)
    g1 = F.skewness(v)
    adjusted = F.when((n >= 3) & ~F.isnan(g1), g1 * F.sqrt(n.cast("double") * (n - 1)) / (n - 2))
    std = F.stddev_samp(v)
    stats = cells.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(~present).alias("n_missing"),
        F.count_if(v == 0).alias("n_zeros"), F.avg(v).alias("mean"), F.when(~F.isnan(std), std).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"), adjusted.alias("skewness"))
    distinct = cells.where(present).groupBy("column_name", "value_num", "value_text").agg(F.lit(1).alias("_one")) \
        .groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    quart = group_quantiles(cells.where(v.isNotNull()), ["column_name"], "value_num",
                            {"q25": 0.25, "median": 0.5, "q75": 0.75}).drop("n")
    dup = rows.agg(F.count(F.lit(1)).alias("_rows")).select("_rows")
    dup = with_one_row(dup, rows.distinct().agg(F.count(F.lit(1)).alias("_distinct")))
    dup = dup.select((F.col("_rows") - F.col("_distinct")).alias("duplicate_rows"))
    out = stats.join(distinct, "column_name", "left").join(quart, "column_name", "left")
    out = with_one_row(out, dup)
    is_text = F.col("column_name").isin(*text) if text else F.lit(False)
    num = lambda c: F.when(~is_text, F.col(c)).alias(c)
    return out.select("column_name", "n_rows", "n_missing", F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"),
                      num("n_zeros"), num("mean"), num("std"), num("min"), num("q25"), num("median"), num("q75"),
                      num("max"), num("skewness"), "duplicate_rows")


def profile_top_values(df: DataFrame, k: int = 10, exclude: list[str] | None = None) -> DataFrame:
    """Each column's k most frequent non-null values (ties by value), with count, share and rank."""
    numeric, text = profiled_columns(df, exclude)
    cells = _long_form(df, numeric, text).where(F.col("value_num").isNotNull() | F.col("value_text").isNotNull())
    counts = cells.groupBy("column_name", "value_num", "value_text").agg(F.count(F.lit(1)).alias("n"))
    top = top_k_per_group(counts, ["column_name"],
                          [F.col("n").desc(), F.col("value_num").asc(), F.col("value_text").asc()], k,
                          salt_on=["value_num", "value_text"])
    total = df.agg(F.count(F.lit(1)).alias("_rows"))
    out = with_one_row(top, total)
    return out.select("column_name", F.col("rank").cast("int").alias("rank"), "value_num", "value_text", "n",
                      (F.col("n") / F.col("_rows")).alias("share"))


DAILY_COLUMNS = [S.ORDER_ID, S.ARTICLE_ID, S.QUANTITY, S.WEIGHT, S.VOLUME, S.TOUR_ID, S.SLOT, S.TARGET]
# Size of the quantile sketches, for a rank error below 0.1%, and of the distinct counts, for one of about 1%.
QUANTILE_SIZE, DISTINCT_SIZE = 8192, 13


def daily_summaries(picks: DataFrame, day: str, numeric: list[str] | None = None, text: tuple[str, ...] = (S.BOX_TYPE,)) -> DataFrame:
    """What a profile of each day's picks is made of, one row per ``day`` and ``column_name``.

    Counts, sums and sketches of several days can be merged, see :func:`profile_days`.  NaN counts as missing.
    """
    cells = [F.struct(F.lit(name).alias("column_name"), F.nanvl(F.col(name).cast("double"), F.lit(None).cast("double")).alias("number"), F.lit(None).cast("string").alias("text"))
             for name in numeric or DAILY_COLUMNS]
    cells += [F.struct(F.lit(name).alias("column_name"), F.lit(None).cast("double").alias("number"), F.col(name).alias("text")) for name in text]
    value = F.coalesce("text", (F.col("number") + 0.0).cast("string"))  # minus zero is zero
    return picks.select(day, F.inline(F.array(*cells))).groupBy(day, "column_name").agg(
        F.count("*").alias("n_rows"), F.count_if(value.isNull()).alias("n_missing"), F.count_if(F.col("number") == 0).alias("n_zeros"),
        F.sum("number").alias("total"), F.min("number").alias("min"), F.max("number").alias("max"),
        F.hll_sketch_agg(value, F.lit(DISTINCT_SIZE)).alias("distinct"), F.kll_sketch_agg_double("number", F.lit(QUANTILE_SIZE)).alias("ranks"))


def profile_days(summaries: DataFrame, numeric: list[str] | None = None, text: tuple[str, ...] = (S.BOX_TYPE,)) -> DataFrame:
    """One row per column from the :func:`daily_summaries` of any days.

    Counts, ``mean``, ``min`` and ``max`` are exact, ``n_distinct``, ``median`` and ``p90`` come from merged sketches.
    """
    merged = summaries.groupBy("column_name").agg(
        *(F.sum(name).alias(name) for name in ("n_rows", "n_missing", "n_zeros", "total")), F.min("min").alias("min"), F.max("max").alias("max"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct")).alias("n_distinct"), F.kll_merge_agg_double("ranks", F.lit(QUANTILE_SIZE)).alias("ranks"))
    counted = F.col("n_rows") - F.col("n_missing")
    number = ~F.col("column_name").isin(*text)

    def quantile(share: float) -> Column:
        return F.when(number & (counted > 0), F.kll_sketch_get_quantile_double("ranks", F.lit(share)))

    # Columns stay in the profile of days without picks.
    names = summaries.sparkSession.createDataFrame([(name,) for name in [*(numeric or DAILY_COLUMNS), *text]], "column_name string")
    merged = names.join(merged, "column_name", "left").fillna(0, ["n_rows", "n_missing", "n_zeros", "n_distinct"])
    return merged.select("column_name", "n_rows", "n_missing", F.when(number, F.col("n_zeros")).alias("n_zeros"), "n_distinct",
                         F.try_divide("total", counted).alias("mean"), "min", "max", quantile(0.5).alias("median"), quantile(0.9).alias("p90"))
