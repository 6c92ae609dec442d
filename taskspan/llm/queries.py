"""Corpus jobs over the tables of one folder: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskspan.llm import (byte_bpe, decontamination, filter_audit, html_extraction, inner_products, jaccard_join, labelled_pages, language_id, language_model,
                          personal_data, token_files, toxicity)
from taskspan.llm.batches import id_remainder
from taskspan.session import checkpoint_root, new_work_dir
from taskspan.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_bpe_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both.

    One row per document: ``doc_id``, ``n_tokens``, ``ids_sha256`` over the ids
    as little-endian unsigned 32-bit integers, ``decoded_sha256`` over the
    decoded bytes.  Null texts count as empty.
    """
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    encoded = byte_bpe.encode_texts(read_table(spark, folder, "documents"), ranks)
    return byte_bpe.decode_ids(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity.

    The model learns from labelled documents of three id classes out of four;
    ``held_out`` marks the fourth.  One row per document: ``doc_id``,
    ``held_out``, ``score`` and ``predicted`` (1 from a score of ``toxicity.TOXIC_FROM`` on).
    """
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = toxicity.fit(toxicity.labelled_sample(documents, labels.where(id_remainder("doc_id", 4) != 2)))
    scored = toxicity.score(documents.select("doc_id", "text"), model, score_column="score")
    return scored.select("doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document.

    The models learn from documents of four id classes out of five;
    ``held_out`` marks the fifth.  One row per document: ``doc_id``,
    ``held_out``, ``lang_pred`` (``und`` without letters), ``score``, and
    ``accepted``, whether the score reaches the calibrated limit.
    """
    documents = read_table(spark, folder, "documents")
    models = language_id.fit(documents.where(id_remainder("doc_id", 5) != 0))
    return language_id.identify(documents, models).select(
        "doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), F.col("language").alias("lang_pred"), "score", "accepted")


def token_file_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all documents to Arrow files, read them back, and return digests.

    One row per document, in the files' order: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` with the end id, and ``ids_crc32`` over
    its ids as little-endian unsigned 32-bit integers.
    """
    index = token_files.write_token_files(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir),
                                          new_work_dir(spark, "token-files"), end_id=2)

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            where = zip(*(batch.column(name).to_pylist() for name in ("file", "position", "n_tokens")))
            crc = [zlib.crc32(token_files.read_ids(*place).astype("<u4").tobytes()) for place in where]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in ("doc_id", "start", "n_tokens")), pa.array(crc, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    return token_files.with_global_start(index).mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def best_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding with all others.

    Components are first turned into ``floor(64 * x)``.  Vectors that are null
    or hold a null or non-finite component take no part.  Columns: ``query_id``, ``rank``,
    ``vec_id``, ``score``.
    """
    checkpoint_root(spark)
    usable = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = (read_table(spark, folder, "embeddings").where(F.coalesce(usable, F.lit(False)))
               .select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"),
                       F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector")).checkpoint())
    return inner_products.top_inner_products(vectors, vectors.where("vec_id % 20 = 0"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``, its code points."""
    field = html_extraction.fit(labelled_pages.pages())
    return html_extraction.extract(read_table(spark, folder, "pages"), field).withColumn("n_chars", F.length("text").cast("long"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document.

    One row per document: ``doc_id``, the counts ``n_email``, ``n_ip``, ``n_card`` and
    ``n_phone`` of the strict formats, ``base_sha256`` over their spans, and
    ``spans``, which has the spans that the trees add too.
    """
    checkpoint_root(spark)
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find(documents, personal_data.fit(documents))
    counts = [personal_data.count_kind("strict", kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.spans_as_text(F.col("strict")), 256).alias("base_sha256"),
                        personal_data.spans_as_text(F.col("spans")).alias("spans"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with similar 5-word shingles: ``doc_id``, ``n_shingles``, ``component_id``."""
    checkpoint_root(spark)
    return jaccard_join.similar_groups(read_table(spark, folder, "documents"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a model of nine id classes out of ten.

    Columns: ``doc_id``, ``held_out`` (the tenth class), ``n_tokens``,
    ``n_known``, ``train_tokens``, ``base_score``, ``score``.
    """
    checkpoint_root(spark)
    documents = read_table(spark, folder, "documents").select("doc_id", "text", (id_remainder("doc_id", 10) == 0).alias("held_out"))
    scored = language_model.score(documents, trains="not held_out")
    return scored.select("doc_id", (id_remainder("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark passage: ``doc_id``, ``item_id``, ``similarity``, ``first_word``, ``n_words``."""
    return decontamination.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove per source, in all 120 orders of applying them; see :func:`filter_audit.filter_orders`."""
    checkpoint_root(spark)
    return filter_audit.filter_orders(filter_audit.survivors(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")))
