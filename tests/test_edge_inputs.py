"""Odd inputs that once gave wrong results; all values are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from taskspan.functions.timestamps import parse_dotted_timestamp
from taskspan.operators.quantiles import group_quantiles
from taskspan.operators.ranking import row_number_within
from taskspan.sources import clean_table
from taskspan.streaming.pick_streams import _hour_of


def test_a_stamp_with_a_line_end_is_null(spark):
    rows = spark.createDataFrame([("2020-03-17-09.05.41.120388",), ("2020-03-17-09.05.41.120388\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_dotted_timestamp("t")).collect()] == [False, True]


def test_quantiles_and_numbers_hold_on_persisted_input_without_exchange_reuse(spark):
    frame = spark.range(200_000).select((F.col("id") % 3).alias("k"), F.rand(5).alias("v"), "id").persist()
    reuse = spark.conf.get("spark.sql.exchange.reuse", "true")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = {r["k"]: r["m"] for r in group_quantiles(frame, ["k"], "v", {"m": 0.5}).collect()}
        numbers = row_number_within(frame, ["k"], ["v", "id"]).groupBy("k").agg(F.max("row_number"), F.countDistinct("row_number"), F.count("*")).collect()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", reuse)
    expected = {r["k"]: r["m"] for r in frame.groupBy("k").agg(F.percentile("v", F.lit(0.5)).alias("m")).collect()}
    frame.unpersist()
    assert got == pytest.approx(expected) and all(r[1] == r[2] == r[3] for r in numbers)


def test_texts_with_line_breaks_survive_the_text_table(spark, tmp_path):
    start = dt.datetime(2020, 3, 17, 9, 5, 41)
    texts = ["a\nb", "\\N", "c\r\nd", "100%25", None, "", 'say "x", \\']
    blank = {f.name: None for f in clean_table.STORED_FIELDS}
    rows = [blank | {"los_pick_id": i, "box_type": text, "pick_start_date": start, "pick_end_date": start} for i, text in enumerate(texts)]
    clean_table.write_clean_csv(spark.createDataFrame(rows, clean_table.STORED_SCHEMA), str(tmp_path / "t"))
    got = {r["los_pick_id"]: r["box_type"] for r in clean_table.read_clean_csv(spark, str(tmp_path / "t")).collect()}
    assert got == dict(enumerate(texts))


def test_hours_do_not_depend_on_the_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        row = spark.sql("select timestamp_ntz'2020-03-29 02:30:15.5' t").select(_hour_of("t").cast("string")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row[0] == "2020-03-29 02:00:00"
