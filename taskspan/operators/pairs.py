"""Articles that are often picked for the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskspan import schema as S
from taskspan.operators.ranking import with_one_row
from taskspan.session import checkpoint_root


def picked_together(picks: DataFrame, least_orders: int = 5, order: str = S.ORDER_ID, article: str = S.ARTICLE_ID) -> DataFrame:
    """Pairs of articles that share at least ``least_orders`` orders, with how much more often than by chance (``lift``).

    An article counts once per order.  Articles in too few orders can't be in a pair and are
    left out before pairs are formed within orders; an order is one box, so it holds few
    articles.  Pairs are counted where they arise, so that an article in most orders is no
    burden to one task.
    """
    checkpoint_root(picks.sparkSession)
    held = picks.where(F.col(order).isNotNull() & F.col(article).isNotNull()).select(F.col(order).alias("order"), F.col(article).alias("art")).distinct().checkpoint()
    often = held.groupBy("art").agg(F.count("*").alias("orders")).where(F.col("orders") >= least_orders)
    rows = held.join(often, "art")
    pairs = rows.toDF("art_a", "order", "orders_a").join(rows.toDF("art_b", "order", "orders_b"), "order").where("art_a < art_b")
    counts = pairs.groupBy("art_a", "art_b").agg(F.count("*").alias("n_orders"), F.first("orders_a").alias("orders_a"), F.first("orders_b").alias("orders_b"))
    counts = with_one_row(counts.where(F.col("n_orders") >= least_orders), held.agg(F.count_distinct("order").alias("_all")))
    lift = F.col("n_orders") * F.col("_all").cast("double") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counts.select("art_a", "art_b", "n_orders", "orders_a", "orders_b", lift.alias("lift"))
