"""Stored forms of the cleaned pick table: comma-separated text and a year/month partitioned table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taskspan import schema as S
from taskspan.operators.cleaning import with_duration

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
CSV_OPTIONS = {"header": "true", "timestampNTZFormat": CSV_TIMESTAMP_FORMAT, "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": "\\N"}
# NULL is written as \N and an empty string as a quoted empty field, so the two stay apart
WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}

STORED_FIELDS = [f for f in S.CLEAN_SCHEMA.fields if f.name not in (S.DIFF, S.DIFF_MICROS, S.TARGET)]
STORED_SCHEMA = T.StructType(STORED_FIELDS)


# Written in place of characters that end a line or could be taken for the null mark.
ESCAPES = {"%": "%25", "\n": "%0A", "\r": "%0D", "\\": "%5C"}
_TEXTS = [f.name for f in STORED_FIELDS if f.dataType == T.StringType()]


def _replaced(column: str, pairs: list[tuple[str, str]]) -> Column:
    text = F.col(column)
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def write_clean_csv(df: DataFrame, path: str) -> None:
    """Write the cleaned picks as comma-separated text with a header.

    Durations are not stored: they are recomputed from the stamps on read, so
    the text never has to carry an interval.  Stamps keep microseconds; NULL
    is written as ``\\N`` and an empty string as ``""``, so both survive.  Line
    breaks, backslashes and percent signs in texts are percent-encoded.
    """
    encoded = df.withColumns({name: _replaced(name, list(ESCAPES.items())) for name in _TEXTS})
    encoded.select(*[f.name for f in STORED_FIELDS]).write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written by :func:`write_clean_csv` with the declared schema and rebuild durations."""
    df = spark.read.schema(STORED_SCHEMA).options(mode="FAILFAST", **CSV_OPTIONS).csv(path)
    back = [(code, mark) for mark, code in reversed(ESCAPES.items())]
    df = df.withColumns({name: _replaced(name, back) for name in _TEXTS})
    return with_duration(df).select(*S.CLEAN_LOG_COLUMNS)


def write_partitioned(df: DataFrame, path: str) -> None:
    """Write partitioned by start year and month, replacing only the partitions present in ``df``."""
    out = df.withColumns({"start_year": F.year(S.START), "start_month": F.month(S.START)})
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("start_year", "start_month").parquet(path)


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read the partitioned table; filters on start_year / start_month prune folders."""
    return spark.read.parquet(path).select(*S.CLEAN_LOG_COLUMNS, F.col("start_year").cast("int"),
                                           F.col("start_month").cast("int"))
