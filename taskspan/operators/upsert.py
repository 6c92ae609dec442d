"""Merging repeated and corrected deliveries into one current row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskspan import schema as S
from taskspan.operators.cleaning import clean_picks

DELIVERY_ORDER = (S.EXPORTED_AT, S.SOURCE_FILE)


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], earliest: bool = False) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` columns, or the smallest with ``earliest``.

    Ties go on to the remaining columns in their order, where null is lowest
    and NaN highest, so the winner never depends on the order of the input.  The
    row is an aggregate: each map task first reduces its own copies of a key
    before the shuffle, and no key is ever held whole by a window.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = (F.min if earliest else F.max)(F.struct(*order, *rest)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns])


def latest_deliveries(log: DataFrame) -> DataFrame:
    """The winning delivery per pick id, as delivered: latest ``exported_at``, then greatest ``source_file``."""
    return latest_per_key(log.drop(S.UNNAMED), [S.PICK_ID], list(DELIVERY_ORDER))


def upsert_picks(log: DataFrame) -> DataFrame:
    """One current, cleaned row per pick id.

    The winner is parsed and cleaned after the merge: if the latest delivery is
    invalid, the pick is absent even when an older copy was valid.
    """
    return clean_picks(latest_deliveries(log))


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Latest delivered forecast per (pick, model version): latest ``created_at``, then larger id."""
    out = latest_per_key(forecasts, ["los_pick_id", "model_version"], ["created_at", "forecast_id"])
    return out.select("los_pick_id", "model_version", "forecast_id", "predicted_seconds", "created_at")
