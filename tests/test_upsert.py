import datetime as dt

from helpers import RAW_SCHEMA, raw_row
from taskspan.operators.upsert import upsert_picks

T1, T2, T3 = dt.datetime(2020, 6, 1), dt.datetime(2020, 6, 2), dt.datetime(2020, 6, 3)
OK = ("2020-06-01-10.0.0.0", "2020-06-01-10.0.5.0")


def _rows():
    return [
        raw_row(1, *OK, box=None, exported=T1), raw_row(1, *OK, box="ROT", exported=T2),  # correction wins
        raw_row(2, *OK, exported=T1), raw_row(2, OK[0], None, exported=T2),  # later invalid removes the pick
        raw_row(3, *OK, source="export/a/f1.csv", exported=T3), raw_row(3, *OK, box="BLAU", source="backfill/f2.csv",
                                                                         exported=T3),  # tie: greater file wins
        raw_row(4, *OK, exported=T1), raw_row(4, *OK, exported=T1),  # exact copies
    ]


def test_latest_delivery_wins(spark):
    out = {r["los_pick_id"]: r for r in upsert_picks(spark.createDataFrame(_rows(), RAW_SCHEMA)).collect()}
    assert sorted(out) == [1, 3, 4]
    assert out[1]["box_type"] == "ROT"
    assert out[3]["source_file"] == "export/a/f1.csv"


def test_merge_is_order_and_batch_insensitive(spark):
    rows = _rows()
    once = upsert_picks(spark.createDataFrame(rows, RAW_SCHEMA))
    reversed_ = upsert_picks(spark.createDataFrame(rows[::-1], RAW_SCHEMA).repartition(3))
    assert sorted(once.collect()) == sorted(reversed_.collect())
