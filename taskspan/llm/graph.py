"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskspan.session import new_work_dir


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that its links reach, for links with the columns ``a`` and ``b``.

    Every round gives each node the smallest node next to it as its label, and follows the
    labels to their ends.  Links are then drawn between labels, and those within a label go, so
    each round has at most half as many nodes.  The links and labels stay distributed.

    Each round's tables are written below ``spark.checkpoint.dir`` and read again.  A
    checkpoint would keep the planner's estimate of their size, which joins multiply: after
    some rounds it has millions of digits and fills the driver's memory.
    """
    spark, work = links.sparkSession, new_work_dir(links.sparkSession, "components")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    labels, open_, number = None, stored(links.select("a", "b").where("a <> b").distinct(), "links"), 0
    while True:
        both = open_.union(open_.select("b", "a")).toDF("node", "near")
        merged, changed = stored(both.groupBy("node").agg(F.least("node", F.min("near")).alias("component")), f"near-{number}"), True
        while changed:  # follow the labels to their ends; the way halves each time
            further = merged.join(merged.toDF("component", "further"), "component")
            merged = stored(further.select("node", F.col("further").alias("component"), (F.col("further") < F.col("component")).alias("moved")), f"merged-{number}")
            changed, merged, number = not merged.where("moved").isEmpty(), merged.drop("moved"), number + 1
        if labels is not None:
            merged_labels = labels.join(merged.toDF("component", "lower"), "component", "left")
            labels = stored(merged_labels.select("node", F.coalesce("lower", "component").alias("component")), f"labels-{number}")
        labels = merged if labels is None else labels
        between = open_.join(merged.toDF("a", "low_a"), "a").join(merged.toDF("b", "low_b"), "b").where("low_a <> low_b")
        open_ = stored(between.select(F.col("low_a").alias("a"), F.col("low_b").alias("b")).distinct(), f"links-{number}")
        if open_.isEmpty():
            return labels
