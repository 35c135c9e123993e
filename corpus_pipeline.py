"""The corpus pipeline: from raw documents to packed training sequences.

Every stage takes ``(spark, docs, tables_dir)`` and works on all documents that the
stage before kept. Its result is written as Parquet and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.boilerplate import remove_boilerplate, trimmed
from contrail.llm.decontamination import remove_contaminated
from contrail.llm.near_duplicates import first_of_each_group
from contrail.llm.packing import pack_documents
from contrail.llm.toxicity import remove_toxic, train_toxicity
from contrail.session import ensure_checkpoint_dir, run_dir
from contrail.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents with a word that is toxic with a probability of 0.7 or more."""
    ensure_checkpoint_dir(spark)
    return remove_toxic(docs, train_toxicity(docs, read_table(spark, tables_dir, "labels")), threshold=0.7)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines found on several sites, and documents that held nothing else."""
    ensure_checkpoint_dir(spark)
    return remove_boilerplate(docs).where((F.col("n_lines_removed") == 0) | (trimmed(F.col("text")) != "")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80 % of five-word shingles."""
    return first_of_each_group(docs, width=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    ensure_checkpoint_dir(spark)
    return remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 1024 tokens."""
    return pack_documents(docs, capacity=1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("boilerplate lines", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark contamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs, folder = read_table(spark, tables_dir, "documents"), run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
