"""Ordering helpers: head and tail of keyed summaries, top-k per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskspan.session import checkpoint_root


def head_tail_keys(keys: DataFrame, key: str, n: int = 10, groups: list[str] | None = None) -> DataFrame:
    """The ``n`` lowest and ``n`` highest distinct keys per group (all of them if there are <= 2n).

    One distinct aggregation, then salted top-k rankings in both directions
    over the distinct keys (the exchange is shared), so nothing is sorted
    whole and a group with very many keys is still split across tasks.
    """
    groups = groups or []
    distinct = keys.select(*groups, key).where(F.col(key).isNotNull()).distinct()
    if not groups:
        # one key column: two distributed top-n scans (TakeOrderedAndProject) over the distinct keys
        low = distinct.orderBy(F.col(key).asc()).limit(n)
        high = distinct.orderBy(F.col(key).desc()).limit(n)
        return low.unionByName(high).distinct()
    low = top_k_per_group(distinct, groups, [F.col(key).asc()], n, salt_on=[key]).drop("rank")
    high = top_k_per_group(distinct, groups, [F.col(key).desc()], n, salt_on=[key]).drop("rank")
    return low.unionByName(high).distinct()


def drop_repeated_values(df: DataFrame, partition: list[str], key: str, value: str) -> DataFrame:
    """Drop a row whose ``value`` equals that of a lower-keyed row of its partition.

    Meant for the at most 2n head-and-tail rows per partition.
    """
    w = Window.partitionBy(*partition, value).orderBy(F.col(key).asc())
    return df.withColumn("_dup", F.row_number().over(w)).where(F.col("_dup") == 1).drop("_dup")


def top_k_per_group(df: DataFrame, groups: list[str], order: list[Column], k: int,
                    salt_buckets: int = 64, salt_on: list[str] | None = None) -> DataFrame:
    """Exact top-k rows per group without holding a large group in one task.

    Rows are first ranked inside (group, salt) sub-partitions, where the salt is
    a hash of ``salt_on`` columns; only each sub-partition's top k survive, and
    the global top k of a group is always among them.  The second ranking sees
    at most ``salt_buckets * k`` rows per group.  Adds ``rank`` from 1.
    """
    salt_cols = [F.col(c) for c in (salt_on or [c for c in df.columns if c not in groups])]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salt_buckets)))
    if not groups:
        salted = salted.withColumn("_all", F.lit(0))
        groups = ["_all"]
        w1 = Window.partitionBy(*groups, "_salt").orderBy(*order)
        first = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
        w2 = Window.partitionBy(*groups).orderBy(*order)
        return first.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= k).drop("_all")
    w1 = Window.partitionBy(*groups, "_salt").orderBy(*order)
    first = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*groups).orderBy(*order)
    return first.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= k)


def with_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame to every row (a broadcast hash join on a constant key)."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one")


def with_one_row_left(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Like :func:`with_one_row`, keeping ``df``'s rows when ``one_row`` is empty."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one", "left") \
        .drop("_one")


def row_number_within(df: DataFrame, keys: list[str], order: list[str], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... within each key by ``order`` (ascending), however many rows a key has.

    Rows are range-partitioned on (keys, order), so a large key is spread over
    many tasks, and stored once.  Each run of a key within a partition is numbered on its own;
    runs that continue a key from earlier partitions, at most one per
    partition, then start after the rows before them.  ``order`` must make rows distinct
    within a key for the numbering to be deterministic.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(c).asc() for c in [*keys, *order]]
    ordered = (df.repartitionByRange(n_parts, *sort_cols).sortWithinPartitions(*sort_cols)
               .withColumn("_pid", F.spark_partition_id()).withColumn("_pos", F.monotonically_increasing_id()).checkpoint())
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    runs = ordered.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_rows"))
    continued = (runs.withColumn("_start", F.sum("_rows").over(before)).where("_start > 0")
                 .select(F.col("_pid").alias("_run_pid"), F.col("_start"), *[F.col(k).alias(f"_run_{k}") for k in keys]))
    same = F.col("_pid") == F.col("_run_pid")
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"_run_{key}"))
    local = F.row_number().over(Window.partitionBy("_pid", *keys).orderBy("_pos"))
    numbered = ordered.withColumn("_local", local).join(F.broadcast(continued), same, "left")
    return numbered.select(*df.columns, (F.coalesce("_start", F.lit(0)) + F.col("_local")).cast("long").alias(name))
