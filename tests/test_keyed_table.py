import datetime as dt
import re

import pytest
from helpers import RAW_SCHEMA, raw_row
from taskspan.sources import keyed_table
from taskspan.sources.keyed_table import KeyedTable
from taskspan.streaming import pick_streams

SCHEMA = "id long, at long, value string"


def rows_of(table):
    return sorted(tuple(row) for row in table.read().collect())


def test_merges_keep_the_latest_row_in_any_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "MOST_PARTS", 2)  # so that four merges also write the table anew
    batches = [[(1, 1, "a"), (2, 5, "b")], [(1, 3, "c"), (1, 3, None)], [(2, 4, "d"), (3, 1, None)], [(1, 1, "a")]]
    for name, order in (("forwards", batches), ("backwards", batches[::-1])):
        table = KeyedTable(spark, str(tmp_path / name), ("id",), ("at",))
        assert table.read() is None
        for batch in order:
            table.merge(spark.createDataFrame(batch, SCHEMA))
        assert rows_of(table) == [(1, 3, "c"), (2, 5, "b"), (3, 1, None)]


def test_a_merge_stopped_before_its_commit_changes_nothing(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path / "t"), ("id",), ("at",), earliest=True)
    table.merge(spark.createDataFrame([(1, 2, "a")], SCHEMA))
    write = KeyedTable._write

    def write_and_stop(self, rows):
        write(self, rows)
        raise KeyboardInterrupt

    monkeypatch.setattr(KeyedTable, "_write", write_and_stop)
    with pytest.raises(KeyboardInterrupt):
        table.merge(spark.createDataFrame([(1, 1, "b")], SCHEMA))
    assert rows_of(table) == [(1, 2, "a")]
    monkeypatch.undo()
    table.merge(spark.createDataFrame([(1, 1, "b")], SCHEMA))
    assert rows_of(table) == [(1, 1, "b")]


def land(spark, rows, folder):
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_stats_forget_the_old_day_of_a_corrected_pick_after_a_stop(spark, tmp_path, monkeypatch):
    landing, state, stats, checkpoint = (str(tmp_path / name) for name in ("landing", "state", "stats", "checkpoint"))

    def run():
        pick_streams.hourly_stats_stream(spark, landing, spark.createDataFrame([], RAW_SCHEMA).schema, state, stats, checkpoint).awaitTermination()
        return {(row["hour_start"], row["n_picks"]) for row in pick_streams.read_hourly_stats(spark, stats).collect()}

    land(spark, [raw_row(1, "2020-06-01-10.1.0.0", "2020-06-01-10.1.5.0")], landing)
    assert run() == {(dt.datetime(2020, 6, 1, 10), 1)}
    land(spark, [raw_row(1, "2020-06-02-11.1.0.0", "2020-06-02-11.1.5.0", exported=dt.datetime(2020, 6, 3))], landing)
    with monkeypatch.context() as stopped:
        stopped.setattr(pick_streams, "current_from_state", lambda *_: 1 / 0)  # stops between the merge and the refresh
        with pytest.raises(Exception):
            run()
    assert run() == {(dt.datetime(2020, 6, 2, 11), 1)}


def test_an_alert_shows_the_earliest_long_delivery_of_all_batches(spark, tmp_path):
    landing, alerts, checkpoint = (str(tmp_path / name) for name in ("landing", "alerts", "checkpoint"))
    for day, end in ((5, "2020-06-01-10.30.0.0"), (4, "2020-06-01-10.20.0.0"), (3, "2020-06-01-10.0.5.0")):
        land(spark, [raw_row(1, "2020-06-01-10.0.0.0", end, exported=dt.datetime(2020, 6, day))], landing)
        pick_streams.long_pick_alerts_stream(spark, landing, spark.createDataFrame([], RAW_SCHEMA).schema, alerts, checkpoint).awaitTermination()
    assert [row["pick_diff_seconds"] for row in pick_streams.read_alerts(spark, alerts).collect()] == [1200.0]


def test_a_lookup_reads_only_the_blocks_of_its_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ("id",), ("at",))
    step = keyed_table.BLOCK_KEYS
    table.merge(spark.createDataFrame([(1, 1, "a"), (step + 1, 1, "b"), (step + 2, 1, "c"), (5 * step, 1, "d")], SCHEMA), tag=7)
    table.merge(spark.createDataFrame([(step + 1, 2, "e")], SCHEMA))
    found = table.read(spark.createDataFrame([(step + 1,), (9 * step,)], "id long"))
    assert sorted(map(tuple, found.collect())) == [(step + 1, 2, "e")]
    filters = re.findall(r"PartitionFilters: \[([^]]*)", found._jdf.queryExecution().executedPlan().toString())
    assert filters and all("_block" in blocks and "1,9" in blocks.replace(" ", "") for blocks in filters)
    assert not table.holds(7) and rows_of(table)[0] == (1, 1, "a")
