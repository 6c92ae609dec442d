"""Stored tables with one current row per key, kept current by merges.

A table is a folder of parts that are never changed.  A merge writes its rows
as a new part and then commits a small record that lists the parts of the new version.
The record is one file, so a merge that stops halfway leaves the last version as it
was.  Reading keeps the winning row per key over all parts, hence merging the same
rows again, in another order or split differently gives the same table.

Parts are laid out in blocks of neighbouring keys, and a lookup reads only the blocks that hold
some of the wanted ones.  Merges cost what they bring; after every ``MOST_PARTS`` of them the whole table
is written as one part.  Parts that the latest record does not list are never
read again and can be removed once no reader uses them.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taskspan.operators.upsert import latest_per_key
from taskspan.tables import read_or_empty

MOST_PARTS = 16
BLOCK_KEYS = 1_000_000
RECORD = "version long, parts array<string>, tag string, columns string"


@dataclass(frozen=True)
class KeyedTable:
    """The table in the folder ``path``; of each key the row with the greatest ``order`` columns wins, or the smallest with ``earliest``.

    ``blocks`` is an SQL expression over key columns that names a row's block; without it, the first key is a
    whole number and its blocks hold ``BLOCK_KEYS`` numbers each.  Any number of readers may use a table while one writer merges.
    """

    spark: SparkSession
    path: str
    keys: tuple[str, ...]
    order: tuple[str, ...]
    earliest: bool = False
    blocks: str = ""

    def _version(self) -> tuple[int, list[str], str | None, str | None]:
        last = read_or_empty(self.spark, f"{self.path}/versions", RECORD).orderBy(F.desc("version")).first()
        return tuple(last) if last else (0, [], None, None)

    def _block(self) -> Column:
        return F.expr(self.blocks or f"{self.keys[0]} div {BLOCK_KEYS}").cast("string")

    def _current(self, parts: list[str], columns: str, wanted: DataFrame | None = None) -> DataFrame:
        stored = self.spark.read.schema(StructType.fromJson(json.loads(columns)).add("_block", "string"))
        found = [stored.parquet(f"{self.path}/parts/{part}") for part in parts]
        rows = reduce(DataFrame.unionByName, found)
        if wanted is not None:
            blocks = [row[0] for row in wanted.select(self._block()).distinct().collect()]  # few next to the keys
            rows = rows.where(F.col("_block").isin(blocks)).join(wanted, wanted.columns, "left_semi")
        return self._winners(rows.drop("_block"))

    def _winners(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, list(self.keys), list(self.order), self.earliest)

    def _write(self, rows: DataFrame) -> str:
        part = uuid.uuid4().hex
        rows.withColumn("_block", self._block()).hint("rebalance", "_block").write.partitionBy("_block").parquet(f"{self.path}/parts/{part}")
        return part

    def read(self, wanted: DataFrame | None = None) -> DataFrame | None:
        """The current rows, or None before the first merge.

        With ``wanted``, a table of distinct values of key columns that name the blocks, only the rows
        of these keys, without reading other blocks.
        """
        _, parts, _, columns = self._version()
        return self._current(parts, columns, wanted) if parts else None

    def holds(self, tag: object) -> bool:
        """Whether the last merge had this tag."""
        return self._version()[2] == str(tag)

    def merge(self, rows: DataFrame, tag: object = None) -> None:
        """Merge rows into the table; they need the columns of the rows merged before."""
        version, parts, _, columns = self._version()
        columns = columns or rows.schema.json()
        parts = [*parts, self._write(self._winners(rows))]
        if len(parts) > MOST_PARTS:
            parts = [self._write(self._current(parts, columns))]
        record = [(version + 1, parts, None if tag is None else str(tag), columns)]
        self.spark.createDataFrame(record, RECORD).coalesce(1).write.mode("append").parquet(f"{self.path}/versions")
