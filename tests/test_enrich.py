from helpers import RAW_SCHEMA, raw_row
from taskspan.operators.enrich import attach_frequencies, enrich_picks
from taskspan.operators.upsert import upsert_picks
from taskspan.functions.durations import round_half_even

OK = ("2020-06-01-10.0.0.0", "2020-06-01-10.0.5.0")


def test_null_keys_drop_in_sequence(spark):
    keys = [(1, 10, 100), (1, None, 100), (None, 10, 100), (2, 10, None), (3, 11, 100)]
    rows = [raw_row(i, *OK, order=o, art=a, tour=t) for i, (o, a, t) in enumerate(keys)]
    picks = upsert_picks(spark.createDataFrame(rows, RAW_SCHEMA))
    got = {(r["los_order_id"], r["art_id"], r["tour_id"]): (r["pick_amount_in_order"], r["art_amount"], r["tour_amount"])
           for r in attach_frequencies(picks).collect()}
    assert got == {(1, 10, 100): (2, 2, 2), (3, 11, 100): (1, 1, 2)}


def test_masking_thresholds(spark):
    rows = [raw_row(i, *OK, order=1 if i < 2 else 2, art=10, tour=100 + (i % 2)) for i in range(3)]
    out = enrich_picks(upsert_picks(spark.createDataFrame(rows, RAW_SCHEMA))).collect()
    assert {r["los_order_id"] for r in out} == {1, -1}  # order 2 has one pick
    assert {r["tour_id"] for r in out} == {-1}  # tours with <= 2 picks
    assert {r["art_id"] for r in out} == {-1}  # articles with <= 50 picks


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (3.5,), (-2.5,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x")).collect()] == [0.0, 2.0, 2.0, 4.0, -2.0]
