"""Runnable jobs over the corpus tables of a dataset folder.

Each takes ``(spark, tables_dir)``, reads its whole tables and returns its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.alignment import align_tokenizers
from contrail.llm.boilerplate import remove_boilerplate
from contrail.llm.decontamination import contamination_report
from contrail.llm.labelled import fold
from contrail.llm.licenses import scan_licenses
from contrail.llm.near_duplicates import near_duplicate_groups
from contrail.llm.neighbours import nearest_neighbours
from contrail.llm.packing import pack_documents
from contrail.llm.quality import score_quality, train_quality
from contrail.llm.token_shards import document_digests, read_token_shards, write_token_shards
from contrail.llm.toxicity import score_toxicity, train_toxicity
from contrail.session import ensure_checkpoint_dir, run_dir
from contrail.sources.tables import read_table


def boilerplate_free_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that stand on several different sites."""
    ensure_checkpoint_dir(spark)
    return remove_boilerplate(read_table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text: ``doc_id, n_words, n_hit, n_items,
    items_sha256`` (of the comma-joined ids of its items), ``contaminated``."""
    ensure_checkpoint_dir(spark)
    report = contamination_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return report.select("doc_id", "n_words", "n_hit", "n_items",
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), width=3, percent=90)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document: ``doc_id, held_out, score, predicted``. One fold in
    five is held out from training."""
    docs, held_out = read_table(spark, tables_dir, "documents"), fold(F.col("doc_id"), 5) == 0
    network = train_quality(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return score_quality(docs, network).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document: ``doc_id, held_out, score, predicted`` and the toxic
    ``spans``. One fold in three is held out from training."""
    docs, held_out = read_table(spark, tables_dir, "documents"), fold(F.col("doc_id"), 3) == 1
    field = train_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return score_toxicity(docs, field).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "spans")


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids as wavelet matrices, read them back and return
    each document's place and checksum: ``doc_id, start, n_tokens, ids_crc32``."""
    path = f"{run_dir(spark, 'token_shards')}/shards"
    write_token_shards(read_table(spark, tables_dir, "documents"), path)
    return document_digests(read_token_shards(spark, path))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours, by inner product, of every 20th vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), capacity=1024)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences and rights notices of each document: ``doc_id, n_words``, the number of
    places of the known phrases with the first and last word where one starts, the labels
    of the phrases and of all findings, a ``score`` and the ``signatures`` found."""
    labels = lambda *lists: F.array_join(F.array_sort(F.array_distinct(F.concat(*(F.col(f"{x}.label") for x in lists)))), ",")
    return scan_licenses(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"), labels("phrases").alias("base_labels"),
        labels("phrases", "signatures").alias("labels"), "score", "signatures")


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level BPE and a SentencePiece model align in each document."""
    return align_tokenizers(read_table(spark, tables_dir, "documents"))
