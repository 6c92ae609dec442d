import datetime as dt
import tempfile

from helpers import RAW_SCHEMA, raw_row
from taskspan import session
from taskspan.operators.upsert import upsert_picks
from taskspan.sources.clean_table import read_clean_csv, read_partitioned, write_clean_csv, write_partitioned


def _picks(spark):
    rows = [raw_row(1, "2020-1-6-3.4.5.5", "2020-01-06-03.04.09.000006", box="GRÜN"),
            raw_row(2, "2020-01-06-10.0.0.0", "2020-01-06-10.0.1.0", box="ROT ", order=None),
            raw_row(3, "2019-12-31-23.59.59.999999", "2020-01-01-0.0.0.1", box="", weight=None),
            raw_row(4, "2020-02-01-10.0.0.0", "2020-02-01-10.0.1.0", box="GRÜN")]
    return upsert_picks(spark.createDataFrame(rows, RAW_SCHEMA))


def test_csv_round_trip_is_exact(spark):
    picks = _picks(spark)
    path = tempfile.mkdtemp(prefix="taskspan-csv-") + "/out"
    write_clean_csv(picks, path)
    back = read_clean_csv(spark, path)
    assert sorted(back.collect()) == sorted(picks.collect())


def test_partitioned_rewrite_replaces_only_present_partitions(spark):
    picks = _picks(spark)
    path = tempfile.mkdtemp(prefix="taskspan-part-") + "/out"
    write_partitioned(picks, path)
    write_partitioned(picks.where("los_pick_id = 4"), path)
    back = read_partitioned(spark, path)
    assert back.count() == 4
    assert {(r["start_year"], r["start_month"]) for r in back.collect()} == {(2020, 1), (2019, 12), (2020, 2)}
    assert read_partitioned(spark, path).where("start_year = 2020 AND start_month = 2").count() == 1


def test_hourly_stats_stream_drops_a_day_whose_picks_vanish(spark):
    import os
    from helpers import RAW_SCHEMA as schema
    from taskspan.streaming.pick_streams import hourly_stats_stream, read_hourly_stats

    work = tempfile.mkdtemp(prefix="taskspan-stream-")
    landing, state, stats, ckpt = (os.path.join(work, p) for p in ("landing", "state", "stats", "ckpt"))
    first = [raw_row(1, "2020-01-06-10.0.0.0", "2020-01-06-10.0.1.0", exported=dt.datetime(2020, 1, 7)),
             raw_row(2, "2020-01-07-11.0.0.0", "2020-01-07-11.0.3.0", exported=dt.datetime(2020, 1, 8))]
    # pick 1 is corrected later into an invalid delivery, leaving 2020-01-06 without picks
    second = [raw_row(1, "2020-01-06-10.0.0.0", None, exported=dt.datetime(2020, 1, 9))]
    for rows in (first, second):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(landing)
        hourly_stats_stream(spark, landing, schema, state, stats, ckpt).awaitTermination()
    out = read_hourly_stats(spark, stats).collect()
    assert [(r["hour_start"], r["n_picks"]) for r in out] == [(dt.datetime(2020, 1, 7, 11), 1)]


def test_stored_rows_are_compressed_densely(spark):
    rows = session.stored(spark.range(10), "numbers")
    assert rows.count() == 10 and all(name.endswith(".zstd.parquet") for name in rows.inputFiles())
