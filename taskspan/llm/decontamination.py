"""Finds passages of a benchmark in documents.

Each passage is compared with windows of its own length.  A window can only be
similar if it has a shingle of the passage, so windows are laid where such a
shingle stands.  A window's SimHash is looked up among those of the passages of its length.
They are cut into blocks of bits: two within the radius differ by no more than the radius'
share of a block in at least one, so each passage is entered under all values that near.
The passages found are verified by the exact weighted similarity of their word shingles.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskspan.llm.batches import text_blocks
from taskspan.llm.words import mix, sequence_hashes, word_hashes

SHINGLE = 5
# Windows with a similarity of 0.75 differ from their passage in 10 or 11 bits on average, and in more than 23 about once in 10,000 times.
RADIUS = 23
BLOCKS = 8
ITEMS_PER_BLOCK = 20_000
SCHEMA = "doc_id long, item_id long, similarity double, first_word long, n_words long"
# ASCII punctuation counts as white space, so that marks put around words don't hide a passage.
_MARKS = str.maketrans({mark: " " for mark in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"})


def _plain(text: str) -> str:
    return text.lower().translate(_MARKS)


def fingerprint(words: np.ndarray) -> int:
    """SimHash of word hashes: bit by bit, what most words have."""
    bits = np.unpackbits(mix(words).view(np.uint8)).reshape(len(words), 64).sum(axis=0)
    return int(np.packbits(2 * bits > len(words)).view(np.uint64)[0])


class FingerprintIndex:
    """Fingerprints of texts of known lengths, by the values that are near each of their ``BLOCKS`` blocks of bits."""

    WIDTH = 64 // BLOCKS
    NEAR = [change for change in range(1 << WIDTH) if change.bit_count() <= RADIUS // BLOCKS]

    def __init__(self, fingerprints: list[int], lengths: list[int]):
        self.fingerprints = fingerprints
        self.numbers: defaultdict[tuple[int, int, int], list[int]] = defaultdict(list)
        for number, (value, length) in enumerate(zip(fingerprints, lengths)):
            for at in range(BLOCKS):
                for change in self.NEAR:
                    self.numbers[length, at, self._part(value, at) ^ change].append(number)

    def _part(self, value: int, at: int) -> int:
        return value >> at * self.WIDTH & (1 << self.WIDTH) - 1

    def within_radius(self, value: int, length: int) -> list[int]:
        """Numbers of all fingerprints of texts of this length that differ in at most ``RADIUS`` bits."""
        near = {number for at in range(BLOCKS) for number in self.numbers.get((length, at, self._part(value, at)), ())}
        return [number for number in near if (value ^ self.fingerprints[number]).bit_count() <= RADIUS]


def _shingles(words: np.ndarray) -> np.ndarray:
    return sequence_hashes(words, min(SHINGLE, len(words)))


class Passages:
    """One block of benchmark passages, ready to be looked for.

    ``spread`` tells in how many passages of the whole benchmark a shingle is, for those in several.
    """

    def __init__(self, ids: list[int], texts: list[str], spread: dict[int, int], threshold: float):
        hashes, lengths = word_hashes([_plain(text) for text in texts])
        ends = np.cumsum(lengths)
        words = [hashes[end - length:end] for end, length in zip(ends, lengths)]
        used = [number for number, found in enumerate(words) if len(found)]
        self.ids, self.words, self.threshold = [ids[number] for number in used], [words[number] for number in used], threshold
        self.shingles = [_shingles(found) for found in self.words]
        # A shingle that many passages have says less about each of them.
        self.weight = {shingle: 1 / count for shingle, count in spread.items()}
        # Where each shingle stands: its size, then passages and offsets by hash.
        self.places: defaultdict[int, defaultdict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for number, found in enumerate(self.shingles):
            for offset, shingle in enumerate(found.tolist()):
                self.places[min(SHINGLE, len(self.words[number]))][shingle].append((number, offset))
        self.index = FingerprintIndex([fingerprint(found) for found in self.words], [len(found) for found in self.words])

    def similarity(self, number: int, window: np.ndarray) -> float:
        """Weighted Jaccard similarity of the shingles of a passage and a window, repeats counted; shingles that the passage lacks weigh 1."""
        size, left = min(SHINGLE, len(self.words[number])), Counter(self.shingles[number].tolist())
        both, either = 0.0, sum(self.weight.get(shingle, 1.0) * count for shingle, count in left.items())
        for shingle in sequence_hashes(window, size).tolist():
            if left[shingle] > 0:
                left[shingle] -= 1
                both += self.weight.get(shingle, 1.0)
            else:
                either += self.weight.get(shingle, 1.0) if shingle in left else 1.0
        return both / either

    def find(self, texts: list[str]) -> list[dict[int, tuple[float, int, int]]]:
        """For each text the passages that it has: similarity, first word and number of words of the best window."""
        hashes, lengths = word_hashes([_plain(text) for text in texts])
        ends = np.cumsum(lengths)
        found: list[dict[int, tuple[float, int, int]]] = [{} for _ in texts]
        windows = set()
        for size, places in self.places.items():
            sequences = sequence_hashes(hashes, size)
            wanted = np.sort(np.fromiter(places, np.uint64))
            coarse = np.zeros(1 << 20, bool)
            coarse[wanted & np.uint64((1 << 20) - 1)] = True
            hits = np.flatnonzero(coarse[sequences & np.uint64((1 << 20) - 1)])
            hits = hits[np.isin(sequences[hits], wanted)]
            owners = np.searchsorted(ends, hits, "right")
            for hit, owner, shingle in zip(hits.tolist(), owners.tolist(), sequences[hits].tolist()):
                first, last = int(ends[owner] - lengths[owner]), int(ends[owner])
                if hit + size <= last:
                    for number, offset in places[shingle]:
                        length = len(self.words[number])
                        windows.add((owner, max(first, min(hit - offset, last - length)), length, last))
        for owner, start, length, last in windows:
            window = hashes[start:min(start + length, last)]
            for number in self.index.within_radius(fingerprint(window), length):
                similarity = self.similarity(number, window)
                if similarity >= self.threshold and similarity > found[owner].get(number, (0.0,))[0]:
                    found[owner][number] = (similarity, start - int(ends[owner] - lengths[owner]), len(window))
        return found


def find_passages(frame: DataFrame, benchmark: DataFrame, threshold: float = 0.75, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Benchmark passages in whole texts: ``doc_id``, ``item_id``, ``similarity``, ``first_word``, ``n_words``.

    One row for each input row and passage that is in it, with the best window.
    Null texts, and passages without words, match nothing.  A passage of fewer than five
    words has one shingle, all its words.  The benchmark goes through the documents in
    blocks of about ``ITEMS_PER_BLOCK`` passages, which bounds what workers hold and
    does not change the result.
    """
    texts = frame.select(F.col(f"`{id_column}`").cast("long").alias("doc_id"), F.col(f"`{text_column}`").alias("text"))
    items = benchmark.select(F.col(f"`{item_column}`").cast("long").alias("item_id"), F.col(f"`{item_text_column}`").alias("text")).where("text is not null")
    blocks = max(1, -(-items.count() // ITEMS_PER_BLOCK))
    items = items.distinct().withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)).cast("int"))
    spread = (items.mapInArrow(_passage_shingles, "block int, shingle long").groupBy("shingle")
              .agg(F.count("*").alias("passages"), F.collect_set("block").alias("blocks")).where("passages > 1"))
    if blocks > 1:
        spread = spread.checkpoint()
    results = []
    for block in range(blocks):
        rows = items.where(F.col("block") == block).orderBy("item_id", "text").collect()
        shared = spread.where(F.array_contains("blocks", block)).select("shingle", "passages").collect()
        results.append(_find_block(texts, [row["item_id"] for row in rows], [row["text"] for row in rows],
                                   {row["shingle"] % 2**64: row["passages"] for row in shared}, threshold))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found


def _passage_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different shingles of each passage."""
    for rows, block in text_blocks(batches):
        hashes, lengths = word_hashes([_plain(text) for text in block])
        ends = np.cumsum(lengths)
        found = [np.unique(_shingles(hashes[end - length:end])) if length else np.zeros(0, np.uint64) for end, length in zip(ends, lengths)]
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(rows.column("block").to_numpy(), [len(x) for x in found]), pa.int32()),
                                          pa.array(np.concatenate(found).view(np.int64))], ["block", "shingle"])


def _find_block(texts: DataFrame, ids: list[int], passages: list[str], spread: dict[int, int], threshold: float) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast((ids, passages, spread))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = Passages(*shared.value, threshold)
        for rows, block in text_blocks(batches):
            found = [(doc_id, wanted.ids[number], *what) for doc_id, items in zip(rows.column("doc_id").to_pylist(), wanted.find(block))
                     for number, what in items.items()]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found)],
                                                 schema=pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("similarity", pa.float64()),
                                                                   ("first_word", pa.int64()), ("n_words", pa.int64())]))

    return texts.mapInArrow(find, SCHEMA)
