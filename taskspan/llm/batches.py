"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_CHARS = 4_000_000


def id_remainder(id_column: str, modulus: int) -> Column:
    """``crc32`` of the id written as text, modulo ``modulus``; a null id counts as the empty text."""
    return F.pmod(F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")), F.lit(modulus))


def text_blocks(batches: Iterable[pa.RecordBatch], text_column: str = "text",
                block_chars: int = BLOCK_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut Arrow batches into runs of rows with about ``block_chars`` bytes of text; null texts become empty.

    A single longer text forms a block of its own, so texts are never cut.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column(text_column)).fill_null(0).to_pylist()
        first, held = 0, 0
        for row, size in enumerate(sizes):
            if held and held + size > block_chars:
                part = batch.slice(first, row - first)
                yield part, [text or "" for text in part.column(text_column).to_pylist()]
                first, held = row, 0
            held += size
        if first < batch.num_rows:
            part = batch.slice(first)
            yield part, [text or "" for text in part.column(text_column).to_pylist()]
