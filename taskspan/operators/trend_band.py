"""Confidence band of a least-squares line, by resampling."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskspan import schema as S

# Rows are resampled in groups dealt by a hash of their ids; up to some thousand rows nearly every row is a group of its own.
GROUPS = 65_536


def trend_band(df: DataFrame, x: str = S.PRODUCT, y: str = S.TARGET, below: float = 1800.0, resamples: int = 2000, points: int = 100,
               seed: int = 0, row_id: str = S.PICK_ID) -> DataFrame:
    """The 95% band around the line of ``y`` on ``x`` over rows with ``y`` under ``below``.

    One row per ``point``: ``x``, equally spaced over its range, ``fitted``, and ``lower`` and
    ``upper``, between which 95% of the lines lie that are fitted to resamples.  No rows if
    there are fewer than 3 rows or ``x`` is constant.

    One pass over the data adds up each group's products, in decimals, so that the band doesn't
    depend on the order of the rows.  The resamples then draw groups, which are at most ``GROUPS``.
    """
    number = [F.col(name).cast("decimal(18,6)").alias(alias) for name, alias in ((x, "x"), (y, "y"))]
    rows = df.where((F.col(y) < below) & F.col(x).isNotNull()).select(F.pmod(F.xxhash64(F.lit(seed), row_id), F.lit(GROUPS)).alias("part"), *number)
    sums = rows.groupBy("part").agg(F.count("*").alias("n"), *(F.sum(term).cast("double") for term in (F.col("x"), F.col("y"), F.col("x") * F.col("x"), F.col("x") * F.col("y"))),
                                    F.min("x").cast("double"), F.max("x").cast("double"))
    parts = np.array(sums.orderBy("part").collect(), float).reshape(-1, 8)[:, 1:]  # at most GROUPS rows
    schema = "point int, x double, fitted double, lower double, upper double"
    if parts[:, 0].sum() < 3 or parts[:, 5].min() == parts[:, 6].max():
        return df.sparkSession.createDataFrame([], schema)
    terms, least, most = parts[:, :5], parts[:, 5].min(), parts[:, 6].max()

    def line(weights: np.ndarray) -> tuple[float, float] | None:
        n, sum_x, sum_y, sum_xx, sum_xy = weights @ terms
        spread = n * sum_xx - sum_x * sum_x
        if spread <= 1e-9 * n * sum_xx:
            return None
        slope = (n * sum_xy - sum_x * sum_y) / spread
        return slope, (sum_y - slope * sum_x) / n

    def resample(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            drawn = (np.random.default_rng([seed, number]).integers(0, len(terms), len(terms)) for number in frame["id"])
            lines = [line(np.bincount(rows, minlength=len(terms))) for rows in drawn]
            yield pd.DataFrame([found for found in lines if found], columns=["slope", "intercept"])

    slope, intercept = line(np.ones(len(terms)))
    place = F.lit(least) + (F.col("point") - 1) * F.lit((most - least) / (points - 1))
    lines = df.sparkSession.range(resamples).mapInPandas(resample, "slope double, intercept double")
    values = lines.select("*", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point")).withColumn("x", place)
    band = values.groupBy("point", "x").agg(F.percentile(F.col("slope") * F.col("x") + F.col("intercept"), F.array(F.lit(0.025), F.lit(0.975))).alias("band"))
    return band.select("point", "x", (F.lit(slope) * F.col("x") + F.lit(intercept)).alias("fitted"), F.col("band")[0].alias("lower"), F.col("band")[1].alias("upper"))
