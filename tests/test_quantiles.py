import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from taskspan.operators.quantiles import approx_group_quantiles, group_quantiles


def test_exact_quantiles_match_brute_force_on_a_hot_group(spark):
    rng = np.random.default_rng(7)
    n = 6000
    g = np.where(rng.random(n) < 0.5, "hot", rng.choice(["a", "b", "c"], n))
    v = np.round(rng.exponential(8, n), 2)  # many ties
    pdf = pd.DataFrame({"g": g, "v": v})
    pdf.loc[::53, "v"] = np.nan
    df = spark.createDataFrame(pdf).withColumn("v", F.when(~F.isnan("v"), F.col("v"))).repartition(5)
    got = group_quantiles(df, ["g"], "v", {"q25": 0.25, "med": 0.5, "p90": 0.9}).toPandas().set_index("g").sort_index()
    clean = pdf.dropna()
    for name, p in [("q25", 0.25), ("med", 0.5), ("p90", 0.9)]:
        exp = clean.groupby("g")["v"].quantile(p).sort_index()
        assert np.allclose(got[name].values, exp.values, rtol=0, atol=1e-9), name
    assert (got["n"].values == clean.groupby("g").size().sort_index().values).all()


def test_global_and_even_count_median(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (10.0,), (20.0,)], "v double")
    r = group_quantiles(df, [], "v", {"m": 0.5}).first()
    assert r["n"] == 4 and r["m"] == 6.0


def test_result_does_not_depend_on_partitioning(spark):
    df = spark.range(0, 2001).select((F.col("id") % 7).alias("g"), (F.col("id") * 1.5).alias("v"))
    a = sorted(group_quantiles(df.repartition(3), ["g"], "v", {"m": 0.5}, accuracy=20).collect())
    b = sorted(group_quantiles(df.repartition(17), ["g"], "v", {"m": 0.5}).collect())
    assert a == b


def test_approx_quantile_rank_error(spark):
    df = spark.range(0, 10000).select((F.col("id") * 1.0).alias("v"), F.lit(1).alias("g"))
    r = approx_group_quantiles(df, ["g"], "v", {"m": 0.5}).first()
    assert abs(r["m"] - 5000) <= 0.001 * 10000 + 1


def test_interpolation_rounds_like_duckdb(spark):
    import duckdb

    rng = np.random.default_rng(3)
    rows = []
    for g in range(300):
        rows += [(g, float(x)) for x in np.round(rng.exponential(10, int(rng.integers(2, 40))), 6)]
    pdf = pd.DataFrame(rows, columns=["g", "v"])
    probs = {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q90": 0.9, "q95": 0.95}
    got = group_quantiles(spark.createDataFrame(pdf), ["g"], "v", probs).toPandas().set_index("g").sort_index()
    con = duckdb.connect()
    con.register("t", pdf)
    sql = "select g, " + ", ".join(f"quantile_cont(v, {p}) as {k}" for k, p in probs.items()) + " from t group by g"
    exp = con.execute(sql).df().set_index("g").sort_index()
    for k in probs:
        assert (got[k].values == exp[k].values).all(), k


def test_narrowed_ranks_equal_sorted_ones(spark):
    """Groups far above the size from which ranks are bracketed, with ties, extremes and a null key."""
    rng = np.random.default_rng(11)
    values = {"ties": np.round(rng.exponential(3, 9000)), "even": np.arange(8000.0), "two": np.repeat([1.0, 2.0], 4000), "wide": rng.normal(0, 1e9, 5001), None: rng.random(6000),
              "few": np.array([5.0, 1.0])}
    pdf = pd.DataFrame([(group, float(value)) for group, found in values.items() for value in found], columns=["g", "v"])
    probs = {"least": 0.0, "low": 0.001, "q25": 0.25, "median": 0.5, "near": 0.5005, "p90": 0.9, "most": 1.0}
    found = {row["g"]: row for row in group_quantiles(spark.createDataFrame(pdf).repartition(7), ["g"], "v", probs, accuracy=200).collect()}
    assert set(found) == set(values)
    for group, wanted in values.items():
        assert np.allclose([found[group][name] for name in probs], np.quantile(wanted, list(probs.values())), rtol=1e-12), group


def test_large_groups_are_counted_not_sorted(spark):
    """Of a large group only the values near the wanted ranks are told apart."""
    rows = spark.range(100_000).select(F.col("id").cast("double").alias("v"))
    result = group_quantiles(rows, [], "v", {"m": 0.5}, accuracy=1000)
    assert result.first()["m"] == 49999.5
    plan = result._jdf.queryExecution().executedPlan()
    aggregate = plan.toString()
    assert "percentile_approx" in aggregate and "rangepartitioning" not in aggregate


def test_no_values(spark):
    assert group_quantiles(spark.createDataFrame([(None,)], "v double"), [], "v", {"m": 0.5}).isEmpty()
