"""Frequency features: rows per order, article and tour, rare-id masking, product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskspan import schema as S
from taskspan.functions.durations import in_year, round_half_even
from taskspan.operators.cleaning import with_duration

ORDER_THRESHOLD = 1
ARTICLE_THRESHOLD = 50
TOUR_THRESHOLD = 2


def restrict_to_year(df: DataFrame, year: int = 2020, ts: str = S.START) -> DataFrame:
    return df.where(in_year(ts, year))


def key_counts(df: DataFrame, key: str, name: str) -> DataFrame:
    """Rows per non-null key: a hash aggregation with map-side partial counts."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def attach_frequencies(df: DataFrame) -> DataFrame:
    """Attach order, article and tour row counts in sequence.

    Order counts are taken over rows with an order id; article counts over
    those rows that also have an article id; tour counts over rows with all
    three.  Rows missing any of the three ids drop out.  Each count table is
    aggregated before it is joined back; AQE broadcasts a count table that
    turns out small and splits the partition of a hot key otherwise.
    """
    with_order = df.where(F.col(S.ORDER_ID).isNotNull())
    with_article = with_order.where(F.col(S.ARTICLE_ID).isNotNull())
    with_tour = with_article.where(F.col(S.TOUR_ID).isNotNull())
    orders = key_counts(with_order, S.ORDER_ID, S.ORDER_COUNT)
    articles = key_counts(with_article, S.ARTICLE_ID, S.ARTICLE_COUNT)
    tours = key_counts(with_tour, S.TOUR_ID, S.TOUR_COUNT)
    return with_tour.join(orders, S.ORDER_ID).join(articles, S.ARTICLE_ID).join(tours, S.TOUR_ID)


def mask_rare_ids(df: DataFrame, order_threshold: int = ORDER_THRESHOLD,
                  article_threshold: int = ARTICLE_THRESHOLD, tour_threshold: int = TOUR_THRESHOLD) -> DataFrame:
    """Set ids to -1 where their count marks them rare (order ``==``, others ``<=``)."""
    return df.withColumns({
        S.ORDER_ID: F.when(F.col(S.ORDER_COUNT) == order_threshold, F.lit(-1).cast("long")).otherwise(F.col(S.ORDER_ID)),
        S.TOUR_ID: F.when(F.col(S.TOUR_COUNT) <= tour_threshold, F.lit(-1).cast("long")).otherwise(F.col(S.TOUR_ID)),
        S.ARTICLE_ID: F.when(F.col(S.ARTICLE_COUNT) <= article_threshold, F.lit(-1).cast("long")).otherwise(F.col(S.ARTICLE_ID)),
    })


def volume_weight_product(volume: str = S.VOLUME, weight: str = S.WEIGHT):
    return round_half_even(F.col(volume) * F.col(weight))


def enrich_picks(df: DataFrame, **thresholds) -> DataFrame:
    """Frequencies, masking and the rounded volume-weight product.

    Durations that ``df`` leaves out are derived last, so that the joins need not carry them.
    """
    out = mask_rare_ids(attach_frequencies(df), **thresholds).withColumn(S.PRODUCT, volume_weight_product())
    if S.TARGET not in df.columns:
        out = with_duration(out)
    extra = [c for c in (S.SOURCE_FILE, S.EXPORTED_AT) if c in df.columns]
    return out.select(*(S.CLEAN_COLUMNS + [S.ORDER_COUNT, S.ARTICLE_COUNT, S.TOUR_COUNT, S.PRODUCT] + extra))


def rounded_volume_weight_features(df: DataFrame) -> DataFrame:
    """Volume and weight rounded half to even and their product recomputed from them."""
    v, w = round_half_even(S.VOLUME), round_half_even(S.WEIGHT)
    return df.select(S.PICK_ID, v.alias(S.VOLUME), w.alias(S.WEIGHT), round_half_even(v * w).alias(S.PRODUCT))
