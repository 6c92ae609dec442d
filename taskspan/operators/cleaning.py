"""Cleaning of delivered pick records: parsed stamps, valid durations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskspan import schema as S
from taskspan.functions.durations import duration_micros, micros_to_seconds, valid_duration, year_start
from taskspan.functions.timestamps import parse_dotted_timestamp

MIN_YEAR_EXCLUSIVE = 2000


def parse_stamps(df: DataFrame, start: str = S.START, end: str = S.END) -> DataFrame:
    """Replace the stamp text columns by parsed ``timestamp_ntz`` columns.

    The stamps are parsed in a plain projection (whose generated code Spark
    splits into small, JIT-compilable methods), then passed through a lateral
    ``explode`` of a one-element array.  That Generate node keeps later
    filters on the parsed values from being pushed below it and inlined into
    every predicate, so each stamp is parsed exactly once per row.
    """
    others = [c for c in df.columns if c not in (start, end)]
    parsed = df.select(*others, parse_dotted_timestamp(start).alias("_start"),
                       parse_dotted_timestamp(end).alias("_end"))
    pair = F.struct(F.col("_start").alias(start), F.col("_end").alias(end))
    lateral = parsed.select(*others, F.explode(F.array(pair)).alias("_stamps"))
    return lateral.select(*[F.col(f"_stamps.{c}").alias(c) if c in (start, end) else F.col(c) for c in df.columns])


def year_after(ts: str, year: int = MIN_YEAR_EXCLUSIVE):
    """Year of ``ts`` greater than ``year``, as a range predicate."""
    return F.col(ts) >= year_start(year + 1)


def with_duration(df: DataFrame, start: str = S.START, end: str = S.END) -> DataFrame:
    """Add ``pick_diff`` (interval), its microsecond remainder and seconds."""
    d = duration_micros(start, end)
    return df.withColumns({
        S.DIFF: F.col(end) - F.col(start),
        S.DIFF_MICROS: F.pmod(d, F.lit(1_000_000)),
        S.TARGET: micros_to_seconds(d),
    })


def keep_clean(df: DataFrame, start: str = S.START, end: str = S.END) -> DataFrame:
    """Keep rows with both stamps parsed, both years after 2000 and 0 <= d < 24 h.

    Expects parsed stamps; the filter is a pure row predicate, so it is applied
    inside the scan stage and pushed as far down as Catalyst can.
    """
    return df.where(
        F.col(start).isNotNull() & F.col(end).isNotNull()
        & year_after(start) & year_after(end)
        & valid_duration(duration_micros(start, end))
    )


def clean_columns(df: DataFrame) -> list[str]:
    """The cleaned column order, keeping delivery lineage columns if present."""
    extra = [c for c in (S.SOURCE_FILE, S.EXPORTED_AT) if c in df.columns]
    return S.CLEAN_COLUMNS + extra


def clean_picks(df: DataFrame) -> DataFrame:
    """Parse, filter and derive durations of raw pick rows (stamps as text).

    One row per surviving input row; repeated rows and pick ids stay as
    delivered; the unnamed trailing export column is dropped.
    """
    parsed = keep_clean(parse_stamps(df))
    return with_duration(parsed).select(*clean_columns(df))


def data_quality_by_file(log: DataFrame, file_col: str = S.SOURCE_FILE) -> DataFrame:
    """Rows lost to each cleaning rule, per delivered file (one aggregation pass)."""
    start, end = parse_dotted_timestamp(S.START), parse_dotted_timestamp(S.END)
    both = start.isNotNull() & end.isNotNull()
    old = both & ((start < year_start(MIN_YEAR_EXCLUSIVE + 1)) | (end < year_start(MIN_YEAR_EXCLUSIVE + 1)))
    recent = both & ~old
    d = duration_micros(start, end)
    staged = log.select(
        F.col(file_col).alias(file_col),
        F.col(S.START).isNull().alias("null_start"),
        (F.col(S.START).isNotNull() & start.isNull()).alias("bad_start"),
        F.col(S.END).isNull().alias("null_end"),
        (F.col(S.END).isNotNull() & end.isNull()).alias("bad_end"),
        old.alias("old_year"),
        (recent & (d < 0)).alias("negative_duration"),
        (recent & (d >= S.DAY_MICROS)).alias("day_or_longer"),
        (recent & valid_duration(d)).alias("kept"),
    )
    flags = ["null_start", "bad_start", "null_end", "bad_end", "old_year", "negative_duration", "day_or_longer", "kept"]
    return staged.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(f)).alias(f) for f in flags]
    )
