"""The whole corpus pipeline over the small documents and some made-up ones."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from contrail.sources.tables import read_table
from tests.llm.rows import some_words


def test_pipeline_keeps_clean_documents_only(spark, small_dir, scratch):
    given = read_table(spark, small_dir, "documents")
    item = read_table(spark, small_dir, "benchmark").where("length(text) > 200").first()["text"]
    clean = {i: " ".join(some_words(90, seed=i)) for i in range(10_000, 10_006)}
    made = clean | {
        10_010: clean[10_000], 10_011: clean[10_001] + " more", 10_012: item, 10_013: "shared by sites\r\n\r\n", 10_014: "shared by sites\r\n ",
        10_015: "shared by sites\n" + " ".join(some_words(90, seed=9)), 10_016: None,
    }
    rows = spark.createDataFrame([(i, text, "en", f"site{i}", 0) for i, text in made.items()], "doc_id long, text string, lang string, source string, n_chars int")
    given.unionByName(rows.select(*(F.col(f.name).cast(f.dataType) for f in given.schema))).write.parquet(f"{scratch}/documents.parquet")
    for name in ("labels", "benchmark"):
        os.symlink(f"{small_dir}/{name}.parquet", f"{scratch}/{name}.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert kept & made.keys() == {*clean, 10_013, 10_015, 10_016}
    toxic = {r.doc_id for r in read_table(spark, small_dir, "labels").where("toxic = 1").collect()}
    assert len(toxic & kept) <= 0.2 * len(toxic)
