import datetime as dt

from helpers import RAW_SCHEMA, raw_row
from taskspan.operators.cleaning import clean_picks, data_quality_by_file


def test_durations_and_rules(spark):
    rows = [
        raw_row(1, "2020-01-06-13.31.34.467040", "2020-01-06-13.31.48.442770"),  # golden row, 13.975730 s
        raw_row(2, "2020-01-06-10.00.00.0", "2020-01-06-10.00.00.0"),  # zero kept
        raw_row(3, "2020-01-06-23.59.58.0", "2020-01-07-0.0.2.0"),  # 4 s across midnight
        raw_row(4, "2020-01-06-0.0.0.0", "2020-01-06-23.59.59.999999"),  # just under a day
        raw_row(5, "2020-01-06-10.0.0.0", "2020-01-07-10.0.0.0"),  # a whole day goes
        raw_row(6, "2020-01-06-10.0.5.0", "2020-01-06-10.0.0.0"),  # negative goes
        raw_row(7, "2000-12-31-23.59.59.0", "2001-01-01-0.0.1.0"),  # year 2000 goes
        raw_row(8, None, "2020-01-06-10.0.0.0"),
        raw_row(9, "2020-01-06-a.b.c.d", "2020-01-06-10.0.0.0"),  # non-digit time fields
        raw_row(10, "2020-01-06-junk", "2020-01-06-10.0.0.0"),  # no four time fields: midnight, kept
    ]
    out = {r["los_pick_id"]: r for r in clean_picks(spark.createDataFrame(rows, RAW_SCHEMA)).collect()}
    assert sorted(out) == [1, 2, 3, 4, 10]
    assert out[1]["pick_diff_microseconds"] == 975730 and out[1]["pick_diff_seconds"] == 13.97573
    assert out[1]["pick_diff"] == dt.timedelta(seconds=13, microseconds=975730)
    assert out[2]["pick_diff_seconds"] == 0.0
    assert out[3]["pick_diff_seconds"] == 4.0
    assert out[4]["pick_diff_seconds"] == 86399.999999
    assert "unnamed_11" not in clean_picks(spark.createDataFrame(rows, RAW_SCHEMA)).columns


def test_quality_counts(spark):
    rows = [
        raw_row(1, "2020-01-06-10.0.0.0", "2020-01-06-10.0.1.0"),
        raw_row(2, None, "2020-01-06-10.0.1.0"),
        raw_row(3, "bad", "2020-01-06-10.0.1.0"),
        raw_row(4, "1900-01-01-0.0.0.0", "2020-01-06-10.0.1.0"),
        raw_row(5, "2020-01-06-10.0.2.0", "2020-01-06-10.0.1.0"),
        raw_row(6, "2020-01-06-10.0.0.0", "2020-01-07-10.0.0.0"),
        raw_row(6, "2020-01-06-10.0.0.0", "2020-01-07-10.0.0.0"),
    ]
    r = data_quality_by_file(spark.createDataFrame(rows, RAW_SCHEMA)).first().asDict()
    assert r == {"source_file": "export/a/f1.csv", "rows": 7, "null_start": 1, "bad_start": 1, "null_end": 0,
                 "bad_end": 0, "old_year": 1, "negative_duration": 1, "day_or_longer": 2, "kept": 1}
