"""Exact Jaccard join on word shingles, and the groups of texts that it links.

Texts with equal shingle sets are one set from the start.  Three facts keep
the work small without losing a link:

* A shingle that only one set has can't be shared.  Sets with too many of those
  have no partner and leave at once.
* With the shingles in one order, rarest first, two similar sets share one among their
  first ones (the prefix).  Only prefixes are indexed.
* Only groups matter.  Each set is first compared with one leader of each
  prefix shingle, which joins most copies; then pairs of sets that share a prefix shingle but
  no group are compared, after a bound from small bitmaps has removed almost
  all that can't be similar.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskspan.llm.batches import text_blocks
from taskspan.llm.graph import components
from taskspan.llm.words import mix, shingle_sets

SHINGLES_PER_PART = 1_000_000
BITMAP_WORDS = 16
# Shingles are compared by 48 bits of their hashes; two sets of a million each have one more in common by chance once in hundreds of pairs.
SHINGLE_BITS = np.uint64(2**48 - 1)
SETS_SCHEMA = "doc_id long, n_shingles long, set_id long"
PARTS_SCHEMA = "part int, set_ids binary, sizes binary, counts binary, shingles binary"
SHARED_SCHEMA = "bucket int, set_ids binary, sizes binary, shingles binary, spread binary"
SIZES_FIT = "least(size, other_size) * 100 >= greatest(size, other_size) * {}"
CANDIDATE_SCHEMA = "set_id long, size long, shared binary, prefix array<long>, bitmap array<long>"


def _set_id(shingles: np.ndarray) -> int:
    """A 64-bit hash of a whole set."""
    return int(mix(np.array([mix(shingles).sum(), mix(shingles * np.uint64(3)).sum() ^ np.uint64(len(shingles))])).sum().astype(np.int64))


def set_ids(texts: DataFrame) -> DataFrame:
    """Size and id of the shingle set of each text; equal sets have equal ids, empty ones none."""
    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in text_blocks(batches):
            sets = shingle_sets(block)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()), pa.array([_set_id(x) if len(x) else None for x in sets], pa.int64())],
                ["doc_id", "n_shingles", "set_id"])

    return texts.mapInArrow(describe, SETS_SCHEMA)


def _dealt_shingles(texts: DataFrame, parts: int) -> DataFrame:
    """The shingles of all sets, dealt into parts by their hashes and packed: many shingles a row."""
    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in text_blocks(batches):
            sets = {_set_id(x): x for x in shingle_sets(block) if len(x)}  # copies within a block count once
            if not sets:
                continue
            shingles, sizes = np.concatenate(list(sets.values())) & SHINGLE_BITS, np.array([len(x) for x in sets.values()], np.int64)
            owner, part = np.repeat(np.arange(len(sets)), sizes), (shingles % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            ends = np.searchsorted(part[order], np.arange(parts), "right")
            ids, rows = np.array(list(sets), np.int64), []
            for number, (start, end) in enumerate(zip([0, *ends[:-1].tolist()], ends.tolist())):
                if end > start:
                    here, counts = np.unique(owner[order[start:end]], return_counts=True)
                    rows.append((number, ids[here].tobytes(), sizes[here].tobytes(), counts.tobytes(), _packed(shingles[order[start:end]])))
            yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["part", "set_ids", "sizes", "counts", "shingles"]),
                                             schema=pa.schema([("part", pa.int32())] + [(n, pa.binary()) for n in ("set_ids", "sizes", "counts", "shingles")]))

    return texts.mapInArrow(deal, PARTS_SCHEMA)


def _joined(column: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def _packed(shingles: np.ndarray) -> bytes:
    """48-bit hashes as 6 bytes each."""
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpacked(column: pd.Series) -> np.ndarray:
    packed = _joined(column, np.uint8).reshape(-1, 6)
    return np.pad(packed, ((0, 0), (0, 2))).view("<u8").ravel()


def candidate_sets(texts: DataFrame, total_shingles: int, threshold: float) -> DataFrame:
    """Sets that may have a similar other one, with the shingles that they share with any and their prefix."""
    parts = max(1, total_shingles // SHINGLES_PER_PART)

    def keep_shared(rows: pd.DataFrame) -> pd.DataFrame:
        counts = _joined(rows["counts"], np.int64)
        sets = np.repeat(_joined(rows["set_ids"], np.int64), counts)
        sizes, shingles = np.repeat(_joined(rows["sizes"], np.int64), counts), _unpacked(rows["shingles"])
        order = np.lexsort((sets, shingles))
        sets, sizes, shingles = sets[order], sizes[order], shingles[order]
        new = np.append(True, (shingles[1:] != shingles[:-1]) | (sets[1:] != sets[:-1]))  # copies in other blocks count once
        sets, sizes, shingles = sets[new], sizes[new], shingles[new]
        _, group, spread = np.unique(shingles, return_inverse=True, return_counts=True)
        shared = spread[group] > 1
        sets, sizes, shingles, spread = sets[shared], sizes[shared], shingles[shared], spread[group][shared]
        bucket = sets % parts
        order = np.argsort(bucket, kind="stable")
        ends = np.searchsorted(bucket[order], np.arange(parts), "right")
        return pd.DataFrame([(number, *(x[order[start:end]].tobytes() for x in (sets, sizes, shingles, spread)))
                             for number, (start, end) in enumerate(zip([0, *ends[:-1].tolist()], ends.tolist())) if end > start],
                            columns=["bucket", "set_ids", "sizes", "shingles", "spread"])

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        sets, sizes, spread = (_joined(rows[name], np.int64) for name in ("set_ids", "sizes", "spread"))
        shingles = _joined(rows["shingles"], np.uint64)
        order = np.lexsort((shingles, spread, sets))  # rarest first within each set
        sets, sizes, shingles = sets[order], sizes[order], shingles[order]
        starts = np.flatnonzero(np.append(True, sets[1:] != sets[:-1]))
        found = []
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(sets)]):
            size = int(sizes[start])
            prefix = size - int(np.ceil(threshold * size)) + 1 - (size - (end - start))
            if prefix > 0:  # else the shingles that no other set has fill the prefix
                shared = np.sort(shingles[start:end])
                bits = np.zeros(BITMAP_WORDS * 64, np.uint8)
                places = np.bincount((mix(shared) % np.uint64(len(bits))).astype(np.int64), minlength=len(bits)) % 2
                bits[:] = places
                found.append((int(sets[start]), size, shared.tobytes(), shingles[start:start + prefix].astype(np.int64), np.packbits(bits).view(np.int64)))
        return pd.DataFrame(found, columns=["set_id", "size", "shared", "prefix", "bitmap"])

    shared = _dealt_shingles(texts, parts).groupBy("part").applyInPandas(keep_shared, SHARED_SCHEMA)
    return shared.groupBy("bucket").applyInPandas(gather, CANDIDATE_SCHEMA)


def _verified(pairs: DataFrame, candidates: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar, by their exact intersection."""
    def side(name: str) -> DataFrame:
        return candidates.select(F.col("set_id").alias(name), F.col("size").alias(f"size_{name}"), F.col("shared").alias(f"shared_{name}"))

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for size_a, a, size_b, b in zip(*(batch.column(name).to_pylist() for name in ("size_a", "shared_a", "size_b", "shared_b"))):
                both = len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True))
                good.append(100 * both >= percent * (size_a + size_b - both))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(check, "a long, b long")


def _pairs_between_groups(keys: DataFrame, candidates: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of sets in different groups that share a prefix shingle and may be similar.

    Near copies share most of their prefix and would be paired at each of its shingles.  A pair is left out where
    one of the two shingles before is shared as well, since it is made there or further ahead: never lost, seldom repeated.
    """
    bitmaps = candidates.select("set_id", "prefix", F.expr("size - length(shared) div 8").alias("unshared"),
                                *[F.col("bitmap")[at].alias(f"w{at}") for at in range(BITMAP_WORDS)])
    one = keys.join(bitmaps, "set_id").withColumn("earlier", F.expr("slice(reverse(array_sort(filter(prefix, shingle -> shingle < key))), 1, 2)")).drop("prefix")
    other = one.select("key", *[F.col(name).alias(f"other_{name}") for name in one.columns if name != "key"])
    # Every bit in which the bitmaps differ stands for a shingle that one set lacks, as do the unshared ones.
    differing = " + ".join(["unshared + other_unshared", *(f"bit_count(w{at} ^ other_w{at})" for at in range(BITMAP_WORDS))])
    similar = f"(200 + 2 * {percent}) * (size + other_size - ({differing})) >= 4 * {percent} * (size + other_size)"
    wanted = f"group <> other_group and set_id < other_set_id and {SIZES_FIT.format(percent)} and {similar} and not arrays_overlap(earlier, other_earlier)"
    return one.join(other, (one["key"] == other["key"]) & F.expr(wanted)).select(F.col("set_id").alias("a"), F.col("other_set_id").alias("b"))


def _links(candidates: DataFrame, percent: int, leader_rounds: int = 2) -> DataFrame:
    """Enough verified links between sets to connect every group; each true group is connected, and no other."""
    fits = SIZES_FIT.format(percent)
    keys = candidates.select("set_id", "size", F.explode("prefix").alias("key"))
    groups = links = None
    for number in range(leader_rounds + 1):
        open_ = keys.withColumn("group", F.col("set_id")) if groups is None else \
            keys.join(groups.toDF("set_id", "group"), "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))
        leaders = (open_.groupBy("key").agg(F.min_by(F.struct("set_id", "size", "group"), F.xxhash64("set_id", F.lit(number))).alias("leader"),
                                            F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high"))
        if number < leader_rounds:
            pairs = (open_.join(leaders, "key").where("group <> leader.group").withColumn("other_size", F.col("leader.size")).where(fits)
                     .select(F.col("set_id").alias("a"), F.col("leader.set_id").alias("b")))
        else:
            pairs = _pairs_between_groups(open_.join(leaders.select("key"), "key"), candidates, percent)
        found = _verified(pairs.distinct(), candidates, percent).checkpoint()
        links = found if links is None else links.union(found)
        groups = components(links)
    return groups


def similar_groups(frame: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 75) -> DataFrame:
    """Group texts whose sets of 5-word shingles have a Jaccard similarity of ``percent`` or more, directly or through others.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id of the
    group, one row for each input row.  A text that is null or has no words is
    linked with nothing and keeps its own id.  Needs a checkpoint folder.
    """
    texts = frame.select(F.col(f"`{id_column}`").cast("long").alias("doc_id"), F.col(f"`{text_column}`").alias("text"))
    sets = set_ids(texts).checkpoint()
    total = sets.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    candidates = candidate_sets(texts, total, percent / 100).checkpoint()
    groups = _links(candidates, percent).toDF("set_id", "group")
    grouped = sets.join(groups, "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))
    smallest = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return (grouped.join(smallest, "group", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
