"""Readers for the tables of one data folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def pick_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pick_log")


def pick_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pick_export_lines")


def pick_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pick_forecasts")


def cart_box_types(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cart_box_types")


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table, or an empty one if nothing has been written to ``path`` yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
