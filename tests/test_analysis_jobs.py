import datetime as dt
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from helpers import RAW_SCHEMA, raw_row
from pyspark.sql import functions as F

from taskspan.operators import pairs, profile, trend_band
from taskspan.plans import analysis, audits, picks


def test_pairs_equal_counting_them_one_by_one(spark):
    """One article is in half of all orders."""
    random.seed(1)
    orders = {number: {random.randrange(1, 25) for _ in range(random.randint(1, 5))} | ({0} if number % 2 else set()) for number in range(400)}
    rows = [(order, article) for order, articles in orders.items() for article in [*articles, *list(articles)[:1]]] + [(None, 0), (1, None), (999, 77)]
    found = {tuple(row)[:2]: tuple(row)[2:] for row in pairs.picked_together(spark.createDataFrame(rows, "los_order_id long, art_id long")).collect()}
    single, both = Counter(x for articles in orders.values() for x in articles), Counter(pair for articles in orders.values() for pair in combinations(sorted(articles), 2))
    wanted = {pair: (n, single[pair[0]], single[pair[1]], pytest.approx(n * 401 / single[pair[0]] / single[pair[1]])) for pair, n in both.items() if n >= 5}
    assert found == wanted and len(found) > 20


def _points(spark, x, y):
    return spark.createDataFrame([(number, float(a), float(b)) for number, (a, b) in enumerate(zip(x, y))], "los_pick_id long, volume_weight_product double, pick_diff_seconds double")


def test_band_is_that_of_resampled_rows_and_holds_the_true_line(spark):
    rng, held = np.random.default_rng(2), 0
    for seed in range(12):
        x = rng.integers(0, 100, 300)
        y = np.round(20 + 0.3 * x + rng.normal(0, 2 + x / 20, 300), 6)
        band = trend_band.trend_band(_points(spark, x, y), resamples=600).orderBy("point").collect()
        held += sum(row["lower"] <= 20 + 0.3 * row["x"] <= row["upper"] for row in band) / len(band)
    assert held / 12 > 0.8
    slope, intercept = np.polyfit(x, y, 1)
    assert len(band) == 100 and band[0]["x"] == x.min() and band[-1]["x"] == x.max()
    assert all(row["fitted"] == pytest.approx(slope * row["x"] + intercept) for row in band)
    lines = np.array([np.polyfit(x[rows], y[rows], 1) for rows in rng.integers(0, 300, (3000, 300))])
    for row in band[::11]:
        values = lines[:, 0] * row["x"] + lines[:, 1]
        assert 0.005 < (values < row["lower"]).mean() < 0.05 and 0.005 < (values > row["upper"]).mean() < 0.05
    again = trend_band.trend_band(_points(spark, x, y).orderBy(F.rand(3)).repartition(7), resamples=600).orderBy("point").collect()
    assert again == band


def test_no_band_without_a_line(spark):
    assert trend_band.trend_band(_points(spark, [1, 2], [1, 2])).isEmpty()
    assert trend_band.trend_band(_points(spark, [3] * 9, range(9))).isEmpty()


def test_days_are_profiled_from_stored_summaries(spark, tmp_path):
    """A late correction moves a pick to another day; another delivery makes one invalid."""
    def row(pick, day, seconds, delivered, **more):
        return raw_row(pick, f"2020-06-0{day}-10.0.0.0", f"2020-06-0{day}-10.0.{seconds}.0", exported=dt.datetime(2020, 6, delivered), **more)

    batches = [[row(1, 1, 5, 1), row(2, 1, 7, 1, qty=0.0), row(3, 2, 9, 2, box=None), row(4, 3, 9, 3, qty=None)],
               [row(1, 2, 6, 8), raw_row(4, None, None, exported=dt.datetime(2020, 6, 9)), row(5, 3, 1, 9, qty=float("nan"), box="GELB")]]
    for number, batch in enumerate(batches):
        for _ in range(2):  # a call that is repeated after a stop changes nothing
            analysis.update_daily_profile(spark, str(tmp_path), spark.createDataFrame(batch, RAW_SCHEMA), number)

    def found(*days):
        return {row["column_name"]: row for row in analysis.read_daily_profile(spark, str(tmp_path), *days).collect()}

    whole, second, none = found(), found(dt.date(2020, 6, 2), dt.date(2020, 6, 2)), found(dt.date(2021, 1, 1))
    assert tuple(whole["pick_diff_seconds"])[1:] == (4, 0, 0, 4, 5.75, 1.0, 9.0, 6.0, 9.0)
    assert tuple(whole["to_pick"])[1:6] == (4, 1, 1, 2, pytest.approx(2 / 3)) and tuple(whole["box_type"])[1:] == (4, 1, None, 2, *[None] * 5)
    assert second["pick_diff_seconds"]["n_rows"] == 2 and second["pick_diff_seconds"]["mean"] == 7.5
    assert len(none) == 9 and tuple(none["to_pick"])[1:] == (0, 0, 0, 0, *[None] * 5)


# The rest checks jobs over the exploration of picks on small inputs worked out by hand.
ROWS = [(1, "ROT", 1.0, 2.0, 10.0), (2, "ROT", 2.0, 4.0, 20.0), (3, "BLAU", 3.0, 6.0, 60.0), (4, None, None, 0.0, 30.0), (4, None, None, 0.0, 30.0)]


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(ROWS, "los_pick_id long, box_type string, a double, b double, pick_diff_seconds double")


def test_profile_of_columns(table):
    found = {row["column_name"]: row for row in profile.profile_columns(table).collect()}
    assert set(found) == {"box_type", "a", "b", "pick_diff_seconds"}
    assert tuple(found["box_type"])[1:] == (5, 2, 2, *[None] * 9, 1)
    assert tuple(found["a"])[1:12] == (5, 2, 3, 0, 2.0, 1.0, 1.0, 1.5, 2.0, 2.5, 3.0) and found["a"]["skewness"] == pytest.approx(0)
    assert found["b"]["n_zeros"] == 2 and found["b"]["median"] == 2.0 and found["b"]["duplicate_rows"] == 1


def test_profile_reads_its_input_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = spark.range(100).selectExpr("double(id) a", "string(id % 3) b").mapInArrow(count, "a double, b string")
    assert profile.profile_columns(rows).count() == 2 and read.value == 100


def test_most_frequent_values(table):
    found = [tuple(row) for row in profile.profile_top_values(table, 1).orderBy("column_name").collect()]
    assert found == [("a", 1, 1.0, None, 1, 0.2), ("b", 1, 0.0, None, 2, 0.4), ("box_type", 1, None, "ROT", 2, 0.4), ("pick_diff_seconds", 1, 30.0, None, 2, 0.4)]


def test_group_means_and_box_types(spark, small):
    rows = [row for row in picks.enriched_picks(spark, small).collect() if row["box_type"] is not None]
    means = {(row["group_column"], row["group_value"]) if "group_column" in row else row[0]: row for row in picks.group_mean_head_tail(spark, small).collect()}
    assert means and len(rows) > len(means)
    log = spark.read.parquet(f"{small}/pick_log.parquet")
    audit = audits.box_type_level_audit_job(spark, small)
    assert audit.count() == log.select("box_type").distinct().count() or audit.count() == log.where("box_type is not null").select("box_type").distinct().count()
