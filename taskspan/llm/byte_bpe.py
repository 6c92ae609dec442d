"""Byte-level BPE encoding and decoding with a public rank file.

Encoding replays the merges over a whole block of the corpus at once.  The
distinct pieces of the block lie in one array of symbols; an inverted index
leads from each mergeable pair to the positions where it stands.  Merges are
applied in rank order, each at all its positions, and only the pairs with the
two neighbours of a merged symbol are looked up anew.  A piece therefore gets
the ids that merging it alone, lowest rank first, would give.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from taskspan.llm.batches import text_blocks
from taskspan.llm.word_cache import WordCache

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

BLOCK_CHARS = 2_000_000  # a worker's memory grows with it, the merges' fixed cost with its inverse
ENCODED_SCHEMA = "doc_id long, n_tokens long, token_ids binary"
DECODED_SCHEMA = ENCODED_SCHEMA + ", decoded binary"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeReplay:
    """Replays all merges of a rank file over many pieces of text at once."""

    NOTHING = 2**31 - 1  # stands beyond both ends of a piece
    AT_ONCE = 100_000  # symbols looked up at a time, to need little memory

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes((byte,))] for byte in range(256)], np.int32)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[pair] for pair in self.pairs.tolist()], np.int32)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of what two neighbours merge into, -1 if they don't."""
        wanted = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.merged[at], np.int32(-1))

    @staticmethod
    def _enter(places: list[list[np.ndarray]], positions: np.ndarray, ranks: np.ndarray) -> None:
        """Enter positions in the index under the ranks of their pairs."""
        positions, ranks = positions[ranks >= 0], ranks[ranks >= 0]
        order = np.argsort(ranks, kind="stable")
        positions, ranks = positions[order], ranks[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1))
        for rank, start, end in zip(ranks[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(ranks)]):
            places[rank].append(positions[start:end])

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece as little-endian unsigned 32-bit integers."""
        if not pieces:
            return []
        symbols = np.append(self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)], np.int32(self.NOTHING))
        nowhere = len(symbols) - 1
        ends = np.cumsum([len(piece) for piece in pieces])
        before, after = np.arange(-1, nowhere, dtype=np.int32), np.arange(1, nowhere + 2, dtype=np.int32)
        before[np.append(0, ends)] = after[ends - 1] = after[nowhere] = nowhere
        stands = np.ones(nowhere + 1, bool)

        # The inverted index: for each rank the positions of the pairs that merge into it.
        places: list[list[np.ndarray]] = [[] for _ in range(int(self.merged.max(initial=0)) + 1)]
        pair_rank = np.concatenate([self._rank(symbols[at:at + self.AT_ONCE], symbols[after[at:at + self.AT_ONCE]])
                                    for at in range(0, len(symbols), self.AT_ONCE)])
        self._enter(places, np.arange(len(symbols), dtype=np.int32), pair_rank)

        disordered: set[int] = set()
        for rank, found in enumerate(places):
            if not found:
                continue
            first = np.concatenate(found)
            first = np.sort(first[pair_rank[first] == rank])
            second = after[first]
            if (touching := second[:-1] == first[1:]).any():  # in a run such as "aaaa" every other pair merges
                index = np.arange(len(first))
                run = np.maximum.accumulate(np.where(np.append(True, ~touching), index, 0))
                first, second = first[(index - run) % 2 == 0], second[(index - run) % 2 == 0]
            following = after[second]
            symbols[first], after[first], before[following] = rank, following, first
            pair_rank[second], stands[second] = -1, False

            previous = before[first]
            previous = previous[(previous < nowhere) & (symbols[previous] != rank)]
            touched = np.concatenate([first, previous])
            pair_rank[touched] = new = self._rank(symbols[touched], symbols[after[touched]])
            if (passed := (new >= 0) & (new < rank)).any():
                disordered.update(np.searchsorted(ends, touched[passed], "right").tolist())
            places[rank] = []
            self._enter(places, touched, new)

        kept = np.append(0, np.cumsum(stands[:nowhere]))[np.append(0, ends)] * 4
        ids = symbols[:nowhere][stands[:nowhere]].astype("<u4").tobytes()
        encoded = [ids[start:end] for start, end in zip(kept[:-1].tolist(), kept[1:].tolist())]
        for piece in disordered:
            encoded[piece] = merge_alone(pieces[piece], self.ranks)
        return encoded


def merge_alone(piece: bytes, ranks: dict[bytes, int]) -> bytes:
    """Ids of one piece, its lowest pair merged first.

    Needed where a merge makes a pair that ranks before it, which the replay has passed.
    """
    parts = [bytes((byte,)) for byte in piece]
    while len(parts) > 1:
        rank, at = min((ranks.get(left + right, len(ranks)), at) for at, (left, right) in enumerate(zip(parts, parts[1:])))
        if rank == len(ranks):
            break
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return np.array([ranks[part] for part in parts], "<u4").tobytes()


def word_encoder(ranks: dict[bytes, int]) -> WordCache:
    """Encodes texts with the split pattern and the ranks."""
    replay, split = MergeReplay(ranks), regex.compile(SPLIT_PATTERN).findall

    def encode_words(words: list[str]) -> list[bytes]:
        cut = [split(word) for word in words]
        pieces = list({piece for found in cut for piece in found})
        ids = dict(zip(pieces, replay.encode([piece.encode() for piece in pieces])))
        return [b"".join([ids[piece] for piece in found]) for found in cut]

    return WordCache(encode_words)


def encode_texts(frame: DataFrame, rank_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text without special tokens.

    Returns ``doc_id``, ``n_tokens`` and ``token_ids``, the ids packed as
    little-endian unsigned 32-bit integers, one row for each input row.  A null
    text counts as empty and has no ids; repeated rows and null ids stay as
    they are.  The rank file is read where this is called and sent to the
    workers; its size doesn't depend on the corpus.
    """
    ranks = frame.sparkSession.sparkContext.broadcast(read_ranks(rank_path))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(ranks.value)
        for rows, texts in text_blocks(batches, block_chars=BLOCK_CHARS):
            ids = encoder.encode(texts)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "n_tokens", "token_ids"])

    return frame.selectExpr(f"cast(`{id_column}` as long) doc_id", f"`{text_column}` text").mapInArrow(encode, ENCODED_SCHEMA)


def decode_ids(frame: DataFrame, rank_path: str) -> DataFrame:
    """Add the column ``decoded``, the bytes that the ``token_ids`` of :func:`encode_texts` stand for.

    Null ids decode to no bytes; an id that the rank file lacks is an error.
    """
    ranks = frame.sparkSession.sparkContext.broadcast(read_ranks(rank_path))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: token for token, rank in ranks.value.items()}.__getitem__
        for batch in batches:
            texts = [b"".join(map(token, memoryview(ids or b"").cast("I"))) for ids in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    return frame.select("doc_id", "n_tokens", "token_ids").mapInArrow(decode, DECODED_SCHEMA)
