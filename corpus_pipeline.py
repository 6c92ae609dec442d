"""Cleans a document corpus for training and encodes it.

``STAGES`` are applied in order.  Each takes ``(spark, docs, folder)``, works on
all documents that the stage before it kept, and returns a DataFrame; all but the last
return the columns of ``docs``.  ``run`` writes every stage's result as Parquet
below the shared checkpoint folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskspan.llm import byte_bpe, decontamination, jaccard_join, personal_data, toxicity
from taskspan.llm.batches import id_remainder
from taskspan.llm.queries import tokenizer_file
from taskspan.session import checkpoint_root, new_work_dir
from taskspan.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are toxic with a probability of ``toxicity.TOXIC_FROM`` or more."""
    labels = read_table(spark, folder, "labels").where(id_remainder("doc_id", 4) != 2)
    model = toxicity.fit(toxicity.labelled_sample(docs, labels))
    return toxicity.score(docs, model, score_column="_toxicity").where(F.col("_toxicity") < toxicity.TOXIC_FROM).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.

    An id with several rows goes only if all of them are copies of others.
    Documents without an id or without words are kept.
    """
    checkpoint_root(spark)
    groups = jaccard_join.similar_groups(docs)
    copies = groups.groupBy("doc_id").agg(F.bool_and(F.col("doc_id") != F.col("component_id")).alias("copied")).where("copied")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = decontamination.find_passages(docs, read_table(spark, folder, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and update their lengths."""
    checkpoint_root(spark)
    found = personal_data.find(docs, personal_data.fit(docs))
    clean = found.withColumn("text", personal_data.redact(F.col("text"), F.col("spans")))
    return clean.withColumn("n_chars", F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document: ``doc_id``, ``n_tokens``, and ``token_ids`` as little-endian unsigned 32-bit integers."""
    return byte_bpe.encode_texts(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("personal_data", redact_personal_data),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    docs, work = read_table(spark, folder, "documents"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
