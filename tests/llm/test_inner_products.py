import random

from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from taskspan.llm.inner_products import top_inner_products


def brute_force(rows, count):
    result = []
    for row, vec_id, vector in rows:
        if vec_id % 5 == 0:
            others = sorted((-sum(a * b for a, b in zip(vector, v)), i, r) for r, i, v in rows if r != row)[:count]
            result += [(vec_id, rank, i, -score) for rank, (score, i, _) in enumerate(others, 1)]
    return sorted(result)


def check(spark, rows, count, shard_rows):
    frame = spark.createDataFrame(rows, "row long, vec_id long, vector array<long>")
    got = top_inner_products(frame, frame.where("vec_id % 5 = 0"), count, shard_rows).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, count)


def test_equals_brute_force_with_ties_over_one_and_many_shards(spark):
    random.seed(3)
    vectors = [[random.randint(-20, 20) for _ in range(6)] for _ in range(300)]
    rows = [(i, i, v) for i, v in enumerate(vectors)] + [(300 + i, 300 + i, [5, 5, 5, 5, 5, 5]) for i in range(80)]
    rows += [(400, 10, [1, 2, 3, 4, 5, 6]), (401, 10, [1, 2, 3, 4, 5, 6]), (402, 402, []), (403, 405, [7])]
    check(spark, rows, 7, 1000)
    check(spark, rows, 7, 60)


def test_large_components_stay_exact_and_few_rows_give_few_results(spark):
    big = 3 * 10**8
    check(spark, [(0, 0, [big, 1]), (1, 1, [big, 2]), (2, 2, [big, 3]), (3, 5, [-big, 0])], 20, 100)
    check(spark, [(0, 0, [1])], 20, 100)
    frame = spark.createDataFrame([], "row long, vec_id long, vector array<long>")
    assert top_inner_products(frame, frame).count() == 0


def test_no_task_holds_all_queries(spark, monkeypatch):
    apply = PandasCogroupedOps.applyInPandas

    def apply_to_small_groups(groups, search, schema):
        def checked(key, own, block):
            assert len(own) <= 100 and len(block) <= 100, f"{len(own)} vectors and {len(block)} queries in a group"
            return search(key, own, block)

        return apply(groups, checked, schema)

    monkeypatch.setattr(PandasCogroupedOps, "applyInPandas", apply_to_small_groups)
    random.seed(4)
    check(spark, [(i, 5 * i, [random.randint(-20, 20) for _ in range(4)]) for i in range(400)], 3, 60)
