"""Token ids as Arrow files of equal-length sequences.

Documents are written in ascending order of their ids, each followed by an end
id, as one stream of ids per file.  The stream is cut into sequences of equal
length, a fixed-size list a row, so that a reader can map a file into memory
and take any sequence or document without copying.  A mask beside each sequence
tells ids from the padding at the end of a file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from taskspan.llm.batches import text_blocks
from taskspan.llm.word_cache import WordCache

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256
WORDS_PER_RUN = 200
INDEX_SCHEMA = "doc_id long, part int, file string, position long, n_tokens long"


def id_type(vocabulary_size: int) -> np.dtype:
    """The narrowest unsigned type that holds every id."""
    return np.dtype("<u2" if vocabulary_size <= 1 << 16 else "<u4")


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> tuple[WordCache, np.dtype]:
    """Encodes with a byte-level tokenizer of the tokenizers library, and the type of its ids; kept for a worker's later tasks.

    Special tokens that a text spells out are ordinary text.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    vocabulary = tokenizer.get_vocab()
    kind = id_type(len(vocabulary))
    # The byte 0 can stand between words that are encoded together, as long as no longer token holds it.
    (mark,) = tokenizer.encode("\0", add_special_tokens=False).ids
    separable = sum(tokenizer.id_to_token(mark) in token for token in vocabulary) == 1

    def encode_words(words: list[str]) -> list[bytes]:
        together = [separable and word[0] == " " and not word[-1].isspace() and "\0" not in word for word in words]
        joined, alone = list(compress(words, together)), [word for word, other in zip(words, together) if not other]
        runs = ["\0".join(joined[first:first + WORDS_PER_RUN]) for first in range(0, len(joined), WORDS_PER_RUN)]
        from_runs, encoded = [], tokenizer.encode_batch_fast(runs + alone, add_special_tokens=False)
        for run in encoded[:len(runs)]:
            ids = np.array(run.ids, np.int64)
            packed, ends = ids.astype(kind).tobytes(), np.append(np.flatnonzero(ids == mark), len(ids)) * kind.itemsize
            from_runs += [packed[start:end] for start, end in zip([0, *(ends[:-1] + kind.itemsize).tolist()], ends.tolist())]
        in_runs, singly = iter(from_runs), (np.array(word.ids, kind).tobytes() for word in encoded[len(runs):])
        return [next(in_runs if joint else singly) for joint in together]

    return WordCache(encode_words, most_words=1_000_000), kind


class SequenceFile:
    """Writes a stream of ids as fixed-size lists of one length."""

    def __init__(self, uri: str, kind: np.dtype, length: int):
        self.kind, self.length, self.held, self.position = kind, length, bytearray(), 0
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length))])
        system, path = fs.FileSystem.from_uri(uri)
        self.sink = system.open_output_stream(path)
        self.writer = pa.ipc.new_file(self.sink, self.schema)

    def append(self, ids: bytes) -> int:
        """Add one document; returns the position of its first id in the stream."""
        start = self.position
        self.held += ids
        self.position += len(ids) // self.kind.itemsize
        whole = self.length * SEQUENCES_PER_BATCH * self.kind.itemsize
        while len(self.held) >= whole:
            self._write(np.frombuffer(bytes(self.held[:whole]), self.kind), SEQUENCES_PER_BATCH * self.length)
            del self.held[:whole]
        return start

    def _write(self, ids: np.ndarray, real: int) -> None:
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(values), self.length) for values in (ids, np.arange(len(ids)) < real)]
        self.writer.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))

    def close(self) -> None:
        rest = np.frombuffer(bytes(self.held), self.kind)
        if len(rest):
            self._write(np.pad(rest, (0, -len(rest) % self.length)), len(rest))
        self.writer.close()
        self.sink.close()


def write_token_files(frame: DataFrame, tokenizer_path: str, folder: str, end_id: int, id_column: str = "doc_id",
                      text_column: str = "text", sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Encode every whole text and write Arrow files below ``folder``; returns their index.

    The index has a row for each document: ``doc_id``, the number and address
    of its file, the position of its first id in the file's stream and
    ``n_tokens`` with the end id.  It is stored as ``folder/index``.  A null
    text counts as empty; null ids come first; rows of one id are ordered by
    their text.  Every attempt of a task writes a file of its own, and the index names the
    files of the attempts that succeeded.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = frame.sparkSession.sparkContext.broadcast(file.read())

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        (encoder, kind), output, part = word_encoder(definition.value), None, TaskContext.get().partitionId()
        end, uri = np.array([end_id], kind).tobytes(), f"{folder}/ids-{part:06d}-{uuid.uuid4().hex}.arrow"
        for rows, texts in text_blocks(batches):
            output = output or SequenceFile(uri, kind, sequence_length)
            ids = [found + end for found in encoder.encode(texts)]
            positions = [output.append(found) for found in ids]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array([part] * len(ids), pa.int32()), pa.array([uri] * len(ids)), pa.array(positions, pa.int64()),
                 pa.array([len(found) // kind.itemsize for found in ids], pa.int64())],
                ["doc_id", "part", "file", "position", "n_tokens"])
        if output:
            output.close()

    ordered = (frame.select(F.col(f"`{id_column}`").cast("long").alias("doc_id"), F.col(f"`{text_column}`").alias("text"))
               .withColumn("tie", F.xxhash64("text")).repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie"))
    ordered.select("doc_id", "text").mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return frame.sparkSession.read.parquet(f"{folder}/index")


@lru_cache(maxsize=4)
def open_token_file(uri: str) -> tuple[pa.RecordBatchFileReader, int]:
    """A reader of one file and the number of ids in each of its batches but the last; local files are mapped."""
    system, path = fs.FileSystem.from_uri(uri)
    source = pa.memory_map(path) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(path)
    reader = pa.ipc.open_file(source)
    return reader, SEQUENCES_PER_BATCH * reader.schema.field("ids").type.list_size


def read_ids(uri: str, position: int, count: int) -> np.ndarray:
    """``count`` ids of a file's stream from ``position`` on; a view of the file if one batch holds them."""
    reader, size = open_token_file(uri)
    first, last = position // size, (position + count - 1) // size
    found = [reader.get_batch(at).column("ids").flatten().to_numpy() for at in range(first, last + 1)]
    joined = found[0] if len(found) == 1 else np.concatenate(found) if found else np.zeros(0, np.uint32)
    return joined[position - first * size:position - first * size + count]


def with_global_start(index: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids of all documents before each one, over all files."""
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("ids"))
    before = files.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("before"))
    return index.join(before, "part").withColumn("start", F.col("before") + F.col("position"))
