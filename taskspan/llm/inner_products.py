"""Exact top-k search by inner product over KD-trees, one tree per shard.

Each shard of the vectors becomes a tree of median splits; every node knows the
tight box around its vectors.  A box bounds the inner product of a query with
all that it holds.  A search visits the boxes with the highest bounds first and
ends when no bound reaches the k-th best score so far.  Queries go through the
shards in two rounds: the first round searches one shard, and its k-th score is the limit
from which the others start.  A task meets one shard with a bounded share of the queries;
the vectors of a shard are repeated for each share.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAF_SIZE = 128
QUERIES_PER_BLOCK = 256
FOUND_SCHEMA = "query_row long, query_id long, row long, vec_id long, score long"


class BoxTree:
    """A KD-tree with a tight box around the vectors of each node."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray):
        order, self.nodes, lows, highs = np.arange(len(vectors)), [], [], []
        open_ = [(0, len(vectors))]
        while len(self.nodes) < len(open_):
            first, last = open_[len(self.nodes)]
            held = vectors[order[first:last]]
            low, high = held.min(axis=0), held.max(axis=0)
            lows.append(low), highs.append(high)
            if last - first <= LEAF_SIZE:
                self.nodes.append((first, last, 0))
                continue
            middle = (last - first) // 2
            order[first:last] = order[first:last][np.argpartition(held[:, np.argmax(high - low)], middle)]
            self.nodes.append((first, last, len(open_)))
            open_ += [(first, first + middle), (first + middle, last)]
        self.vectors, self.ids, self.rows = vectors[order], ids[order], rows[order]
        self.lows, self.highs = np.array(lows), np.array(highs)

    def search(self, queries: np.ndarray, own_rows: np.ndarray, count: int, limits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query the places and scores of its ``count`` best vectors that reach its limit."""
        bounds = np.maximum(queries, 0) @ self.highs.T + np.minimum(queries, 0) @ self.lows.T
        for query, own, limit, bound in zip(queries, own_rows, limits, bounds):
            places, scores = np.zeros(0, np.int64), np.zeros(0, queries.dtype)
            waiting = [(-bound[0], 0)]
            while waiting and -waiting[0][0] >= limit:  # an equal score may still win by its smaller id
                first, last, children = self.nodes[heappop(waiting)[1]]
                if children:
                    heappush(waiting, (-bound[children], children))
                    heappush(waiting, (-bound[children + 1], children + 1))
                    continue
                found = self.vectors[first:last] @ query
                good = np.flatnonzero((found >= limit) & (self.rows[first:last] != own))
                if len(good):
                    places, scores = np.append(places, good + first), np.append(scores, found[good])
                    if len(places) > count:
                        best = np.lexsort((self.ids[places], -scores))[:count]
                        places, scores = places[best], scores[best]
                    if len(places) == count:
                        limit = max(limit, scores.min())
            yield places, scores


def _stack(vectors: Iterable[np.ndarray]) -> np.ndarray:
    """Vectors as a matrix; 64-bit floats as long as those hold every inner product exactly."""
    vectors = list(vectors)
    matrix = np.zeros((len(vectors), max(map(len, vectors))), np.int64)
    for at, vector in enumerate(vectors):
        matrix[at, :len(vector)] = vector
    return matrix


def top_inner_products(vectors: DataFrame, queries: DataFrame, count: int = 20, shard_rows: int = 20_000) -> DataFrame:
    """The ``count`` highest inner products of each query with all other rows, exactly.

    Both frames have ``row`` (unique, the same number for the same row),
    ``vec_id`` and ``vector`` (array of long, without nulls); shorter vectors
    count as filled up with zeros.  A query doesn't meet the row that it comes
    from.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller ``vec_id``.  Fewer rows give fewer results, no rows none.
    Scores must fit 64 bits.  A task holds about ``shard_rows`` vectors and as many queries at most.
    """
    shards, asked_rows = max(1, -(-vectors.count() // shard_rows)), queries.count()
    blocks = max(1, -(-asked_rows // QUERIES_PER_BLOCK))
    sharded = vectors.select(F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard"), "row", "vec_id", "vector")
    asked = queries.select(F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int").alias("block"),
                           F.col("row").alias("query_row"), F.col("vec_id").alias("query_id"), F.col("vector").alias("query_vector"))

    def search(key: tuple, own: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        results = []
        if len(own) and len(block):
            matrix, wanted = _stack(own["vector"]), _stack(block["query_vector"])
            width = max(matrix.shape[1], wanted.shape[1])
            matrix, wanted = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (matrix, wanted))
            if float(np.abs(matrix).max(initial=0)) * float(np.abs(wanted).max(initial=0)) * max(width, 1) < 2.0**53:
                matrix, wanted = matrix.astype(float), wanted.astype(float)  # every sum is still exact, and much faster
            tree = BoxTree(matrix, own["vec_id"].to_numpy(), own["row"].to_numpy())
            limits = block["limit"].fillna(-2.0**62).to_numpy()
            for (query_row, query_id), (places, scores) in zip(block[["query_row", "query_id"]].itertuples(index=False),
                                                       tree.search(wanted, block["query_row"].to_numpy(), count, limits)):
                results.append(pd.DataFrame({"query_row": query_row, "query_id": query_id, "row": tree.rows[places], "vec_id": tree.ids[places],
                                             "score": scores.astype(np.int64)}))
        return pd.concat(results) if results else pd.DataFrame({"query_row": [], "query_id": [], "row": [], "vec_id": [], "score": []}, dtype="int64")

    def search_shards(of: DataFrame, queries_per_shard: int) -> DataFrame:
        shares = max(1, -(-queries_per_shard // shard_rows))
        repeated = sharded.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
        dealt = of.withColumn("share", F.pmod(F.xxhash64("query_row", F.lit("share")), F.lit(shares)).cast("int"))
        return repeated.groupBy("shard", "share").cogroup(dealt.groupBy("shard", "share")).applyInPandas(search, FOUND_SCHEMA)

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    # The first shard of a query is set by its block; the k-th score there holds for all shards.
    first = search_shards(asked.withColumns({"shard": F.pmod("block", F.lit(shards)).cast("int"), "limit": F.lit(None).cast("double")}),
                          -(-blocks // shards) * QUERIES_PER_BLOCK)
    if shards == 1:
        found = first
    else:
        first = first.checkpoint()
        limits = first.groupBy("query_row").agg(F.when(F.count("*") >= count, F.min("score")).cast("double").alias("limit"))
        others = F.array_except(F.sequence(F.lit(0), F.lit(shards - 1)), F.array(F.pmod("block", F.lit(shards)).cast("int")))
        rest = (asked.join(limits, "query_row", "left").withColumn("shard", F.explode(others)))
        found = first.unionByName(search_shards(rest, asked_rows))
    return best(found).select("query_id", "rank", "vec_id", "score")
