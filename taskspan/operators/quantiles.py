"""Exact and approximate quantiles per group, in bounded memory per task.

``F.median`` / ``F.percentile`` keep every value of a group in one task's buffer.  Pick
durations are nearly unique and one group (a box type, the hot article, a whole year) can hold
a large share of all rows, so the exact operator narrows the values down instead of sorting them:

1. a mergeable sketch per large group brackets each wanted rank between two values;
2. one aggregation counts the rows per value inside the brackets and, between brackets,
   all rows together; a few of 10,000 rows of a large group lie inside;
3. running sums over these counts give the rows at the ranks ``floor`` and ``ceil`` of ``(n - 1) * p``;
4. interpolate ``(1 - frac) * lo + frac * hi``, rounded once.

The narrow projection is stored once for both passes; no group is held or sorted whole.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskspan.session import stored

# The sketches' rank error is at most 1 / ACCURACY of a group; brackets are twice as wide to either side.
ACCURACY = 10_000


_SPLIT = 134217729.0  # 2**27 + 1, Dekker's splitting constant for doubles


def _with_split(df: DataFrame, a: str) -> DataFrame:
    """``a == a_h + a_l`` with both halves holding at most 26 significant bits."""
    df = df.withColumn("_c", F.lit(_SPLIT) * F.col(a))
    df = df.withColumn(f"{a}_h", F.col("_c") - (F.col("_c") - F.col(a)))
    return df.withColumn(f"{a}_l", F.col(a) - F.col(f"{a}_h")).drop("_c")


def _interpolate(df: DataFrame, lo: str, hi: str, frac: str, out: str) -> DataFrame:
    """``(1 - frac) * lo + frac * hi`` with the first product fused into the sum.

    The product ``(1 - frac) * lo`` is kept exact as a sum of two doubles
    (Dekker) and added to ``frac * hi`` with an exact two-sum, so the result is
    rounded once as a fused multiply-add would round it.  Medians of
    microsecond durations often sit exactly on a decimal tie, where a unit in
    the last place decides how the value rounds.  Runs on the selected rank
    rows only.
    """
    df = df.withColumns({"_a": F.lit(1.0) - F.col(frac), "_c2": F.col(frac) * F.col(hi)})
    df = _with_split(_with_split(df, "_a"), lo)
    df = df.withColumn("_p", F.col("_a") * F.col(lo))
    df = df.withColumn("_pe", ((F.col("_a_h") * F.col(f"{lo}_h") - F.col("_p")) + F.col("_a_h") * F.col(f"{lo}_l")
                               + F.col("_a_l") * F.col(f"{lo}_h")) + F.col("_a_l") * F.col(f"{lo}_l"))
    df = df.withColumn("_s", F.col("_p") + F.col("_c2"))
    df = df.withColumn("_bb", F.col("_s") - F.col("_p"))
    df = df.withColumn("_t", (F.col("_p") - (F.col("_s") - F.col("_bb"))) + (F.col("_c2") - F.col("_bb")))
    df = df.withColumn(out, F.col("_s") + (F.col("_t") + F.col("_pe")))
    return df.drop("_a", "_c2", "_a_h", "_a_l", f"{lo}_h", f"{lo}_l", "_p", "_pe", "_s", "_bb", "_t")


def group_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float], *,
                    count_name: str = "n", accuracy: int = ACCURACY) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value`` per group of ``keys``.

    Returns ``keys + [count_name] + list(probs)``: the non-null count and one
    column per named probability, interpolated at 0-based position
    ``(n - 1) * p`` of the sorted non-null values (so ``0.5`` is the mean of
    the two middle values for an even count).  Groups without values are
    absent; a null key is a group.  ``accuracy`` changes the work, not the result.
    """
    groups = [f"_key{at}" for at in range(len(keys))] or ["_key0"]
    own = [F.col(key).alias(name) for key, name in zip(keys, groups)] or [F.lit(0).alias("_key0")]
    rows = stored(df.select(*own, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull()), "quantiles")

    # Smaller groups are taken whole, so that the sketches' error is some rows at least.
    around = [min(max(p + side / accuracy, 0.0), 1.0) for p in probs.values() for side in (-2, 2)]
    cuts = (rows.groupBy(*[F.col(name).alias(f"_of{name}") for name in groups])
            .agg(F.count("*").alias("_n"), F.percentile_approx("_v", around, accuracy).alias("_cuts")).where(F.col("_n") >= 4 * accuracy).drop("_n"))
    same = reduce(and_, (F.col(name).eqNullSafe(F.col(f"_of{name}")) for name in groups))
    brackets = [(F.get("_cuts", F.lit(2 * at)), F.get("_cuts", F.lit(2 * at + 1))) for at in range(len(probs))]
    outside = F.col("_cuts").isNotNull() & ~reduce(or_, (F.col("_v").between(*bracket) for bracket in brackets))
    below = F.array_max(F.array(F.lit(float("-inf")), *(F.when(high < F.col("_v"), high) for _, high in brackets)))
    counts = (rows.join(cuts, same, "left").select(*groups, F.when(outside, below).otherwise(F.col("_v")).alias("_v"), outside.alias("_outside"))
              .groupBy(*groups, "_v", "_outside").agg(F.count("*").alias("_rows")))

    group = Window.partitionBy(*groups)
    ranked = counts.withColumns({"_end": F.sum("_rows").over(group.orderBy("_v", "_outside").rowsBetween(Window.unboundedPreceding, 0)),
                                 "_n": F.sum("_rows").over(group)})
    found = F.when(F.col("_outside"), F.raise_error(F.lit("a rank lies outside its bracket")).cast("double")).otherwise(F.col("_v"))

    def at_rank(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("_end")) & (rank >= F.col("_end") - F.col("_rows")), found))

    places = {name: (F.col("_n") - 1) * F.lit(float(p)) for name, p in probs.items()}
    values = ranked.groupBy(*groups, "_n").agg(*(at_rank(end(place)).alias(f"_{side}{at}") for at, place in enumerate(places.values())
                                                 for side, end in (("lo", F.floor), ("hi", F.ceil))))
    each = values.select(*groups, "_n", F.inline(F.array(*(
        F.struct(F.lit(name).alias("_name"), F.col(f"_lo{at}").alias("_lo"), F.col(f"_hi{at}").alias("_hi"), (place - F.floor(place)).alias("_frac"))
        for at, (name, place) in enumerate(places.items())))))
    wide = _interpolate(each, "_lo", "_hi", "_frac", "_value").groupBy(*groups).agg(
        F.first("_n").alias(count_name), *(F.max(F.when(F.col("_name") == name, F.col("_value"))).alias(name) for name in probs))
    return wide.select(*(F.col(name).alias(key) for key, name in zip(keys, groups)), count_name, *probs)


def group_medians(df: DataFrame, keys: list[str], value: str, name: str = "median", **kw) -> DataFrame:
    return group_quantiles(df, keys, value, {name: 0.5}, **kw)


def approx_group_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                           accuracy: int = 10_000) -> DataFrame:
    """Quantiles from mergeable Greenwald-Khanna summaries (rank error <= n / accuracy).

    A single hash-aggregation pass with partial summaries on the map side;
    memory per group is bounded by the accuracy, not by the group size.
    """
    names = list(probs)
    pct = F.percentile_approx(F.col(value), [float(probs[n]) for n in names], accuracy)
    out = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), pct.alias("_pa"))
    return out.select(*keys, "n", *[F.col("_pa")[i].alias(n) for i, n in enumerate(names)])
