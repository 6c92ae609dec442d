import numpy as np

from taskspan.plans import picks
from taskspan.plans.inputs import current_picks, enriched_picks


def _acceptable(values, v, q):
    """v is a value of the group whose rank (any rank among equal values) is within 0.001 n + 1 of q n."""
    values = np.sort(values)
    n = len(values)
    lo = np.searchsorted(values, v, "left") + 1
    hi = np.searchsorted(values, v, "right")
    if lo > hi:
        return False
    best = min(abs(r - q * n) for r in (lo, hi, min(max(round(q * n), lo), hi)))
    return best <= 0.001 * n + 1


def test_approx_median_by_box_type(spark, small):
    rows = enriched_picks(spark, small).where("box_type is not null").select("box_type", "pick_diff_seconds").toPandas()
    got = picks.approx_median_by_box_type(spark, small).toPandas()
    assert len(got) > 0
    for r in got.itertuples():
        vals = rows.loc[rows.box_type == r.box_type, "pick_diff_seconds"].values
        assert r.n_picks == len(vals) and _acceptable(vals, r.median_seconds, 0.5)


def test_approx_duration_quantiles(spark, small):
    vals = enriched_picks(spark, small).select("pick_diff_seconds").toPandas().pick_diff_seconds.dropna().values
    got = picks.approx_duration_quantiles(spark, small).orderBy("q").toPandas()
    assert list(got.q) == list(picks.APPROX_QUANTILES)
    assert all(_acceptable(vals, v, q) for q, v in zip(got.q, got.value))
    assert (np.diff(got.value.values) >= 0).all()


def test_approx_distinct_articles_by_day(spark, small):
    exact = current_picks(spark, small).where("art_id is not null").selectExpr("to_date(pick_start_date) as day", "art_id") \
        .groupBy("day").agg({"art_id": "count"}).toPandas().set_index("day")
    distinct = current_picks(spark, small).where("art_id is not null").selectExpr("to_date(pick_start_date) as day", "art_id") \
        .distinct().groupBy("day").count().toPandas().set_index("day")
    got = picks.approx_distinct_articles_by_day(spark, small).toPandas().set_index("day")
    assert (got.n_picks == exact.loc[got.index, "count(art_id)"]).all()
    rel = (got.approx_articles - distinct.loc[got.index, "count"]).abs() / distinct.loc[got.index, "count"]
    assert (rel <= 0.05).all()
