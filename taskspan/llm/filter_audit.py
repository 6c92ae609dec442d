"""How document filters interact: what each removes, in every order of applying them.

A document that fails some of the filters survives exactly the sets of filters that hold
none of those.  With five filters there are 32 sets, so its survival is one 32-bit word.
Adding up the words bit by bit gives the survivors of every set of filters, and all figures
for all orders follow from these 32 numbers per part and label.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTERS = "ABCDE"
SETS = 2 ** len(FILTERS)
ORDERS = ["".join(order) for order in permutations(FILTERS)]
SPACE = r"[\x20\x09-\x0D]+"
# Words held back in a task before they are counted.
HELD_WORDS = 1_000_000

# Bit s of word f tells whether a document that fails the filters f survives the set s.
SURVIVAL_WORDS = np.array([sum(1 << kept for kept in range(SETS) if not kept & failed) for failed in range(SETS)], np.uint32)


def failed_filters(text: Column) -> Column:
    """The filters A to D that a text fails, as the bits 0 to 3.

    A: under 50 words.  B: fewer than 65% of its words differ.  C: over 5% of its code
    points are A-Z.  D: holds one of ``#$%&*|``.  Words are cut at ASCII white space and
    keep their case; a text without words fails A alone.
    """
    words = F.filter(F.split(text, SPACE), lambda word: word != "")

    def judge(words: Column) -> Column:
        fails = [F.size(words) < 50,
                 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
                 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
                 F.regexp_like(text, F.lit("[#$%&*|]"))]
        return sum((F.when(fail, 1 << bit).otherwise(0) for bit, fail in enumerate(fails)), F.lit(0))

    return F.transform(F.array(words), judge)[0]


def count_bits(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set, bit 0 first.

    Carry-save addition turns three words into one of sums and one of carries, which
    count double, until two words of each weight are left.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c, rest = words[:third], words[third:2 * third], words[2 * third:3 * third], words[3 * third:]
            either = a ^ b
            carries.append((a & b) | (c & either))
            words = np.concatenate([either ^ c, rest])
        counts += weight * ((words[:, None] >> np.arange(32, dtype=np.uint32)) & 1).sum(0, dtype=np.int64)
        words, weight = np.concatenate(carries) if carries else words[:0], 2 * weight
    return counts


def _count_survivors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Survivors of every set of filters for the rows of a task, by part and label."""
    held, size = [], 0

    def counted() -> pa.RecordBatch:
        rows = pd.concat(held)
        parts = []
        for (part, good, toxic), failed in rows.groupby(["part", "good", "toxic"], sort=False)["failed"]:
            kept = count_bits(SURVIVAL_WORDS[failed.to_numpy()])
            parts.append(pd.DataFrame({"part": part, "filters": np.arange(SETS, dtype=np.int32), "kept": kept, "good": kept * good, "toxic": kept * toxic}))
        return pa.RecordBatch.from_pandas(pd.concat(parts), preserve_index=False)

    for batch in batches:
        held.append(batch.to_pandas())
        size += batch.num_rows
        if size >= HELD_WORDS:
            yield counted()
            held, size = [], 0
    if size:
        yield counted()


def survivors(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that survive each set of filters: ``part``, ``filters`` (a set as bits), ``kept``, ``good``, ``toxic``.

    ``documents`` has ``doc_id``, ``text`` and ``source``, which names the part (null counts
    as the empty name, a null text as empty); ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``.  An id with several label rows counts as good or toxic if one of them says so.
    Filter E drops a text that also occurs under a smaller id, removed or not; a row without
    an id never fails it.  Needs ``spark.checkpoint.dir``: every text is read once, and what
    is kept of it is stored there.
    """
    text = F.coalesce("text", F.lit(""))
    judged = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
                              failed_filters(text).alias("failed")).checkpoint()
    # Joined by document, not by text, so that a text with very many copies is no hot key.
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(*(F.max(F.coalesce(F.col(name) == 1, F.lit(False)).cast("int")).alias(mark)
                                           for name, mark in (("quality", "good"), ("toxic", "toxic"))))
    repeated = F.when(F.col("doc_id").isNotNull() & F.col("is_first").isNull(), 1 << 4).otherwise(0)
    words = (judged.join(first, ["doc_id", "digest"], "left").join(marks, "doc_id", "left")
             .select("part", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"), (F.col("failed") + repeated).alias("failed")))
    return (words.mapInArrow(_count_survivors, "part string, filters int, kept long, good long, toxic long")
            .groupBy("part", "filters").agg(*(F.sum(name).alias(name) for name in ("kept", "good", "toxic"))))


def filter_orders(survivors: DataFrame) -> DataFrame:
    """Every step of every order of the filters, from the table that :func:`survivors` returns.

    One row per ``part``, ``filter_order`` and ``step`` (1 to 5), with counts of documents:
    ``kept`` after the step, ``removed`` by it, ``redundant`` (fails its filter, removed
    before), ``unique_fails`` (fails its filter only), ``good_lost`` and ``toxic_lost``
    (removed here), and ``shapley``, what its filter removes in all orders together.
    """
    entry = F.struct("filters", "kept", "good", "toxic")
    tables = survivors.groupBy("part").agg(F.array_sort(F.collect_list(entry)).alias("sets"))
    steps = (tables.withColumn("filter_order", F.explode(F.array(*map(F.lit, ORDERS)))).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS))))))
    place = {name: F.instr("filter_order", name) for name in FILTERS}
    before = sum((F.when(place[name] < F.col("step"), 1 << bit).otherwise(0) for bit, name in enumerate(FILTERS)), F.lit(0))
    own = sum((F.when(place[name] == F.col("step"), 1 << bit).otherwise(0) for bit, name in enumerate(FILTERS)), F.lit(0))
    steps = steps.withColumns({"before": before, "own": own})

    def kept(filters: Column, count: str = "kept") -> Column:
        return F.col("sets")[filters][count]

    def removed(count: str) -> Column:
        return kept(F.col("before"), count) - kept(F.col("before") + F.col("own"), count)

    # A set of s filters stands before the own one in s! (4 - s)! orders.
    rest = len(FILTERS) - 1
    orders = F.array(*(F.lit(factorial(bin(s).count("1")) * factorial(max(rest - bin(s).count("1"), 0))) for s in range(SETS)))
    shapley = F.aggregate(F.sequence(F.lit(0), F.lit(SETS - 1)), F.lit(0).cast("long"), lambda total, s: total + F.when(
        s.bitwiseAND(F.col("own")) == 0, F.get(orders, s) * (kept(s) - kept(s + F.col("own")))).otherwise(0))
    return steps.select("part", "filter_order", "step", kept(F.col("before") + F.col("own")).alias("kept"), removed("kept").alias("removed"),
                        (kept(F.lit(0)) - kept(F.col("own")) - removed("kept")).alias("redundant"),
                        (kept(SETS - 1 - F.col("own")) - kept(F.lit(SETS - 1))).alias("unique_fails"),
                        removed("good").alias("good_lost"), removed("toxic").alias("toxic_lost"), shapley.alias("shapley"))
