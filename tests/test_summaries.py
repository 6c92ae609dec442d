from pyspark.sql import functions as F

from taskspan.operators.histograms import histogram_edges, histogram_equal_bins, histogram_fixed_width
from taskspan.operators.ranking import head_tail_keys
from taskspan.operators.summaries import duration_bucket_counts, describe_column, median_by_category_head_tail


def test_head_tail_keys(spark):
    keys = spark.range(1, 26).select(F.col("id").alias("k"))
    got = sorted(r[0] for r in head_tail_keys(keys, "k").collect())
    assert got == list(range(1, 11)) + list(range(16, 26))


def test_repeated_median_dropped_by_value(spark):
    rows = [("a", 5.0), ("b", 7.0), ("c", 5.0), ("c", 4.0), ("c", 6.0)]
    df = spark.createDataFrame(rows, "box_type string, pick_diff_seconds double")
    got = sorted((r[0], r[2]) for r in median_by_category_head_tail(df).collect())
    assert got == [("a", 5.0), ("b", 7.0)]


def test_right_closed_buckets(spark):
    vals = [0.0, 2.0, 2.000001, 600.0, 610.0, 615.0]
    df = spark.createDataFrame([(v,) for v in vals], "pick_diff_seconds double")
    got = {r["bucket"]: (r["lo"], r["hi"], r["n_picks"]) for r in duration_bucket_counts(df).collect()}
    assert got[1] == (0.0, 2.0, 1) and got[2] == (2.0, 3.0, 1) and got[9] == (60.0, 600.0, 1)
    assert got[10] == (600.0, 610.0, 1) and len(got) == 10  # 0 and 615 fall in no bucket


def test_no_top_bucket_below_600(spark):
    df = spark.createDataFrame([(5.0,), (599.0,)], "pick_diff_seconds double")
    assert duration_bucket_counts(df).count() == 9


def test_histogram_edges_and_bins(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 9.5, 10]] + [(None,)], "x double")
    assert [r["edge"] for r in histogram_edges(df, "x", 2.0).orderBy("i").collect()] == [0, 2, 4, 6, 8, 10, 12]
    fixed = histogram_fixed_width(df, "x", 2.0).orderBy("bin").collect()
    assert [r["n"] for r in fixed] == [2, 2, 0, 0, 1, 1] and sum(r["n"] for r in fixed) == 6
    eq = histogram_equal_bins(df, "x").orderBy("bin").collect()
    assert len(eq) == 10 and eq[-1]["n"] == 2 and sum(r["n"] for r in eq) == 6


def test_equal_bins_constant_column(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    eq = histogram_equal_bins(df, "x").orderBy("bin").collect()
    assert eq[0]["bin_lo"] == 2.5 and eq[-1]["bin_hi"] == 3.5 and sum(r["n"] for r in eq) == 2


def test_describe_empty_input(spark):
    df = spark.createDataFrame([], "pick_diff_seconds double")
    r = describe_column(df).first()
    assert r["count"] == 0 and r["mean"] is None and r["q50"] is None


def test_row_numbers_split_hot_groups(spark):
    from pyspark.sql import Window
    from taskspan.operators.ranking import row_number_within

    # one hot key with most rows, many small keys, ties on the first order column
    df = spark.range(0, 3000).select(F.when(F.col("id") % 5 == 0, F.col("id") % 37).otherwise(F.lit(999)).alias("k"),
                                     (F.col("id") % 11).alias("t"), F.col("id").alias("pid"))
    got = row_number_within(df, ["k"], ["t", "pid"], "rn", partitions=7)
    w = Window.partitionBy("k").orderBy("t", "pid")
    expected = df.withColumn("rn", F.row_number().over(w).cast("long"))
    assert sorted(got.collect()) == sorted(expected.select(*got.columns).collect())
