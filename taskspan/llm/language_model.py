"""Scores of texts under a bigram model kept in a log-frequency Bloom filter.

Counting: every task counts the words and bigrams of the training texts that it
reads, packs them and deals them into parts by their hashes; each part adds up
its counts.  Texts are never shuffled.

The filter holds how often bigrams occur, in powers of two.  A count of level n is
entered under the levels 1 to n, and probing level after level until one is missing reads
it back.  Every bigram is entered from its first occurrence on.  Each part makes a slice
of the filter, sized by what it has to hold, with the exact counts of its words beside
it.  The number of slices follows the corpus.  They are broadcast, and every task that
reads texts probes one slice after another, so it holds one at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskspan.llm.batches import text_blocks
from taskspan.llm.words import mix, word_hashes

BITS_PER_ENTRY = 16
PROBES = 4
BLOCK_BYTES = 8_000_000  # text that a task holds as hashes at a time
SLICE_BYTES = 16_000_000  # text behind one slice
LEVELS = 48
END = np.uint64(0x2545F4914F6CDD1D)  # stands for the end of a text
COUNTS_SCHEMA = "part int, words binary, word_counts binary, bigrams binary, bigram_counts binary"
SLICES_SCHEMA = "part int, words binary, word_counts binary, bits binary, sums binary"
SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts, each text closed by an end, and the number of tokens of each."""
    hashes, lengths = word_hashes(texts)
    return np.insert(hashes, np.cumsum(lengths), END), lengths + 1


def bigrams(hashes: np.ndarray, parts: int) -> np.ndarray:
    """A hash below ``parts * 2**32`` of each token with the one before it; before a text stands an end."""
    return mix(np.append(END, hashes[:-1]) * np.uint64(3) + hashes) % np.uint64(parts << 32)


def _by_part(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts hashes into their parts, and where each part begins and ends."""
    part = (hashes % np.uint64(parts)).astype(np.int32)
    return np.argsort(part, kind="stable"), np.append(0, np.cumsum(np.bincount(part, minlength=parts)))


class FrequencyFilter:
    """One slice of the filter, as packed bits."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @classmethod
    def of(cls, hashes: np.ndarray, levels: np.ndarray) -> FrequencyFilter:
        """Enter each n-gram under the levels 1 to its own."""
        slice_ = cls(np.zeros(max(1, int(levels.sum())) * BITS_PER_ENTRY // 8, np.uint8))
        bits = np.zeros(len(slice_.bits) * 8, bool)
        for level in range(1, int(levels.max(initial=0)) + 1):
            entered = hashes[levels >= level]
            for probe in range(PROBES):
                bits[slice_._places(entered, level, probe)] = True
        slice_.bits = np.packbits(bits, bitorder="little")
        return slice_

    def _places(self, hashes: np.ndarray, level: int, probe: int) -> np.ndarray:
        return (mix(hashes + np.uint64(level * PROBES + probe + 1)) % np.uint64(len(self.bits) * 8)).astype(np.int64)

    def levels(self, hashes: np.ndarray) -> np.ndarray:
        """Read the level of each n-gram by probing from level 1 on."""
        found, open_ = np.zeros(len(hashes), np.uint8), np.arange(len(hashes))
        for level in range(1, LEVELS):
            for probe in range(PROBES):
                places = self._places(hashes[open_], level, probe)
                open_ = open_[self.bits[places >> 3] >> (places & 7).astype(np.uint8) & 1 == 1]
            found[open_] = level
            if not len(open_):
                break
        return found


def log_probabilities(words: np.ndarray, pairs: np.ndarray, total: int, prior: float = 500.0) -> np.ndarray:
    """log10 of each token's probability after the one before it, from the counts of the tokens and of their bigrams.

    A word's own probability counts as ``prior`` observations of it.  The last token is an end, as is the one before the first.
    """
    alone, before = words / (total + 1), np.append(words[-1:], words[:-1])
    return np.log10((np.minimum(pairs, before) + prior * alone) / (before + prior))


def _packed_counts(texts: DataFrame, parts: int) -> DataFrame:
    """Different words and bigrams of each block of texts with their counts, packed by part."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in text_blocks(batches, block_chars=BLOCK_BYTES):
            hashes, _ = tokens(block)
            (words, word_counts), (pairs, pair_counts) = (np.unique(found, return_counts=True) for found in (hashes, bigrams(hashes, parts)))
            (word_order, word_ends), (pair_order, pair_ends) = _by_part(words, parts), _by_part(pairs, parts)
            rows = []
            for part in range(parts):
                own, followed = word_order[word_ends[part]:word_ends[part + 1]], pair_order[pair_ends[part]:pair_ends[part + 1]]
                # Most bigrams occur once in a block; only the others, which come last, need a count.
                followed = followed[np.argsort(pair_counts[followed] != 1, kind="stable")]
                others = pair_counts[followed]
                if len(own) or len(followed):
                    rows.append((part, words[own].tobytes(), word_counts[own].astype(np.uint32).tobytes(),
                                 (pairs[followed] // np.uint64(parts)).astype(np.uint32).tobytes(), others[others != 1].astype(np.uint32).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 4)],
                                             ["part", "words", "word_counts", "bigrams", "bigram_counts"])

    return texts.mapInArrow(count, COUNTS_SCHEMA)


def filter_slices(texts: DataFrame, parts: int) -> DataFrame:
    """Count the texts' words and bigrams, and make a slice of the model from each part.

    ``words`` are sorted hashes with exact ``word_counts``, ``bits`` the filter of the bigrams, and ``sums`` the
    number of different bigrams and their occurrences at each level.
    """
    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        own, counts = (np.frombuffer(b"".join(rows[name]), kind) for name, kind in (("words", np.uint64), ("word_counts", np.uint32)))
        words, which = np.unique(own, return_inverse=True)
        totals = np.bincount(which, weights=counts, minlength=len(words)).astype(np.uint64)
        weights = []
        for sent, more in zip(rows["bigrams"], rows["bigram_counts"]):
            others = np.frombuffer(more, np.uint32)
            weights += [np.ones(len(sent) // 4 - len(others), np.uint32), others]
        pairs, of = np.unique(np.frombuffer(b"".join(rows["bigrams"]), np.uint32), return_inverse=True)
        pair_totals = np.bincount(of, weights=np.concatenate(weights), minlength=len(pairs))
        levels = np.frexp(pair_totals)[1].astype(np.int64)  # 1 has level 1, 2 and 3 have 2, and so on
        part = int(rows["part"].iloc[0])
        held = FrequencyFilter.of(pairs.astype(np.uint64) * np.uint64(parts) + np.uint64(part), levels)
        sums = np.stack([np.bincount(levels, minlength=LEVELS), np.bincount(levels, weights=pair_totals, minlength=LEVELS)])
        return pd.DataFrame([(part, words.tobytes(), totals.tobytes(), held.bits.tobytes(), sums.astype(float).tobytes())],
                            columns=["part", "words", "word_counts", "bits", "sums"])

    return _packed_counts(texts, parts).groupBy("part").applyInPandas(add_up, SLICES_SCHEMA)


def _probe(slices: dict[int, Broadcast], hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Exact count of each token, and the level of its bigram."""
    pairs = bigrams(hashes, parts)
    words, which = np.unique(hashes, return_inverse=True)
    (word_order, word_ends), (pair_order, pair_ends) = _by_part(words, parts), _by_part(pairs, parts)
    counts, levels = np.zeros(len(words)), np.zeros(len(pairs), np.uint8)
    for part, shared in slices.items():
        known, totals, bits = (np.frombuffer(found, kind) for found, kind in zip(shared.value, (np.uint64, np.uint64, np.uint8)))
        if len(slices) > 1:
            vars(shared).pop("_value", None)  # a worker keeps what it has read; drop it, so that it holds one slice at a time
        own = word_order[word_ends[part]:word_ends[part + 1]]
        at = np.minimum(np.searchsorted(known, words[own]), len(known) - 1)
        if len(known):
            counts[own] = np.where(known[at] == words[own], totals[at], 0)
        followed = pair_order[pair_ends[part]:pair_ends[part + 1]]
        levels[followed] = FrequencyFilter(bits).levels(pairs[followed])
    return counts[which], levels


def score(frame: DataFrame, trains: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text; the model counts the texts for which the SQL condition ``trains`` holds.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens of the training texts),
    ``train_tokens``, ``base_score`` (a unigram model with exact counts and 0.1 added) and ``score`` (the bigram model), both log10 of the
    text's probability; one row for each input row.  A null text counts as
    empty and has only its end.
    """
    texts = frame.select(F.col(f"`{id_column}`").cast("long").alias("doc_id"), F.coalesce(F.expr(trains), F.lit(False)).alias("trains"),
                         F.coalesce(F.col(f"`{text_column}`"), F.lit("")).alias("text"))
    training = texts.where("trains").select("text")
    parts = max(1, (training.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SLICE_BYTES)
    context = frame.sparkSession.sparkContext
    slices, different, total, sums = {}, 0, 0, np.zeros((2, LEVELS))
    for row in filter_slices(training, parts).checkpoint().toLocalIterator():
        slices[row["part"]] = context.broadcast((row["words"], row["word_counts"], row["bits"]))
        different += len(row["words"]) // 8
        total += int(np.frombuffer(row["word_counts"], np.uint64).sum())
        sums += np.frombuffer(row["sums"]).reshape(2, LEVELS)
    # A level stands for the mean count of its bigrams.
    means = np.where(sums[0] > 0, sums[1] / np.maximum(sums[0], 1), 2.0 ** (np.arange(LEVELS) - 0.5))
    means[0] = 0

    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in text_blocks(batches, block_chars=BLOCK_BYTES):
            hashes, lengths = tokens(block)
            counts, levels = _probe(slices, hashes, parts)
            starts = np.cumsum(lengths) - lengths
            base = np.log10((counts + 0.1) / (total + 0.1 * (different + 1)))
            scores = log_probabilities(np.maximum(counts, 0.1), means[levels], total)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(lengths), pa.array(np.add.reduceat(counts > 0, starts, dtype=np.int64)),
                                              pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(scores, starts))],
                                             ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    scored = texts.select("doc_id", "text").mapInArrow(rate, SCORES_SCHEMA)
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
