import datetime as dt

import pytest

from taskspan.functions.timestamps import parse_dotted_timestamp

CASES = [
    ("2020-01-06-13.31.34.467040", dt.datetime(2020, 1, 6, 13, 31, 34, 467040)),
    ("2020-1-6-3.4.5.5", dt.datetime(2020, 1, 6, 3, 4, 5, 5)),
    ("2020-01-06-13.31.34", dt.datetime(2020, 1, 6)),
    ("2020-01-06-", dt.datetime(2020, 1, 6)),
    ("2020-01-06-1.1.1.1.1", dt.datetime(2020, 1, 6)),
    (None, None),
    ("2000-12-31-23.59.59.0", dt.datetime(2000, 12, 31, 23, 59, 59)),
    ("2020-01-06", None),
    ("2020-02-30-1.1.1.1", None),
    ("2020-02-29-23.59.59.999999", dt.datetime(2020, 2, 29, 23, 59, 59, 999999)),
    ("2020-01-06-1.1.60.0", None),
    ("2020-01-06-24.0.0.0", None),
    ("2020-01-06-1.1.1.1000000", None),
    ("2020-01-06-a.b.c.d", None),
    ("2020-01-06-1..1.1", None),
    ("NULL", None),
    ("0000-00-00-00.00.00.000000", None),
    ("2020-13-01-", None),
    ("10000-01-01-", None),
    ("2020-03-17T09:05:41.120388", None),
    ("2020-03-17 09:05:41.120388", None),
    (" 2020-01-06-1.1.1.1", None),
]


def test_parser_cases(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(CASES)], "i int, s string")
    got = {r["i"]: r["ts"] for r in df.select("i", parse_dotted_timestamp("s").alias("ts")).collect()}
    for i, (text, expected) in enumerate(CASES):
        assert got[i] == expected, text


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin", "America/New_York"])
def test_parser_ignores_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([("2020-03-29-02.30.00.000001",)], "s string")
        assert df.select(parse_dotted_timestamp("s")).first()[0] == dt.datetime(2020, 3, 29, 2, 30, 0, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
