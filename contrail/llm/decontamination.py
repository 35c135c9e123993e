"""Finding and removing benchmark passages in training documents.

The benchmark's word n-grams form a hash set that is broadcast to all tasks;
every window of every document is looked up in it by hash, and hits are verified
on their words. Each document is read once and only its hits are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What separates words: ASCII characters other than digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Up to so many benchmark windows (about 200 bytes each) are broadcast.
BROADCAST_WINDOWS = 500_000


def words(text: Column) -> Column:
    """The words of a text, with A-Z lower-cased; none for null."""
    return F.coalesce(F.array_remove(F.split(F.translate(text, UPPER, LOWER), SEPARATORS), ""), F.array().cast("array<string>"))


def _hash(words: Column, start: Column, length: int) -> Column:
    return F.xxhash64(*(F.get(words, start + k) for k in range(length)))


def benchmark_windows(benchmark: DataFrame, n: int = 13) -> DataFrame:
    """``window, length, items``: each distinct window of ``n`` consecutive words
    with the ids of the items it occurs in. An item of fewer words is one window;
    one without words has none."""
    size, n_ = F.size("words"), F.lit(n)
    return (
        benchmark.select("item_id", words(F.col("text").cast("string")).alias("words")).where(size > 0)
        .select("item_id", "words", F.explode(F.sequence(F.lit(1), F.greatest(size - n_ + 1, F.lit(1)))).alias("at"))
        .select("item_id", F.slice("words", F.col("at"), n_).alias("window"))
        .groupBy("window").agg(F.collect_set("item_id").alias("items"))
        .withColumn("length", F.size("window"))
    )


def contamination_report(docs: DataFrame, benchmark: DataFrame, n: int = 13, min_share: float = 0.05) -> DataFrame:
    """One row for each distinct ``(doc_id, text)`` of ``docs``: ``doc_id``,
    ``n_words``, ``n_hit`` (words inside a benchmark window), ``n_items`` and
    ``items`` (benchmark items with such windows, as sorted text), ``hits``
    (start and end word of each hit passage) and ``contaminated``: whether there
    are hits and they cover ``min_share`` of the words.

    Null and empty texts have no words and no hits. Items without an id count as
    hits but are not listed. Either table may be empty or have other columns.
    """
    windows = benchmark_windows(benchmark, n).checkpoint()
    sizes = {r["length"]: r["count"] for r in windows.groupBy("length").count().collect()}  # n rows at most
    lengths = sorted(sizes) or [n]
    known = windows.select(
        reduce(lambda other, k: F.when(F.col("length") == k, _hash(F.col("window"), F.lit(0), k)).otherwise(other),
               lengths, F.lit(None).cast("long")).alias("key"), "window", "items")
    small = sum(sizes.values()) <= BROADCAST_WINDOWS

    text = docs.select("doc_id", F.xxhash64(F.col("text").cast("string")).alias("text_hash"),
                       words(F.col("text").cast("string")).alias("words"))
    # Place -1 stands for the document itself and matches nothing.
    places = text.select("doc_id", "text_hash", "words", F.size("words").alias("n_words"),
                         F.explode(F.sequence(F.lit(-1), F.size("words") - 1)).alias("at"))

    def key(k: int) -> Column:
        return F.when((F.col("at") >= 0) & (F.col("at") + k <= F.col("n_words")), _hash(F.col("words"), F.col("at"), k))

    if len(lengths) == 1:
        places = places.withColumn("length", F.lit(lengths[0])).withColumn("key", key(lengths[0]))
    else:
        places = places.select("*", F.inline(F.array(*(
            F.struct(F.lit(k).alias("length"), key(k).alias("key")) for k in lengths))))
    own = F.slice("words", F.greatest("at", F.lit(0)) + 1, F.col("length"))
    if small:
        found = places.join(F.broadcast(known), "key", "left").where((F.col("at") < 0) | (own == F.col("window")))
    else:  # shuffled by key: each place takes its own words only, and documents themselves stay out
        kept = ["doc_id", "text_hash", "n_words", "at", "length"]
        hits = places.where("key IS NOT NULL").select("key", *kept, own.alias("own")).join(known, "key").where("own = window")
        found = places.where("at < 0").select(*kept, F.lit(None).cast(known.schema["items"].dataType).alias("items")).union(
            hits.select(*kept, "items"))
    hit = F.when(F.col("at") >= 0, F.struct("at", (F.col("at") + F.col("length")).alias("end")))
    per_text = found.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").cast("long").alias("n_words"), F.collect_set(hit).alias("hits"),
        F.array_sort(F.array_distinct(F.transform(F.flatten(F.collect_set("items")), lambda i: i.cast("string")))).alias("items"),
    ).withColumn("hits", F.expr("""
        aggregate(array_sort(hits), cast(array() AS array<struct<at: int, end: int>>), (done, x) ->
            CASE WHEN size(done) > 0 AND x.at <= element_at(done, -1).end
                 THEN concat(slice(done, 1, size(done) - 1),
                             array(struct(element_at(done, -1).at AS at, greatest(element_at(done, -1).end, x.end) AS end)))
                 ELSE concat(done, array(x)) END)"""))
    covered = F.aggregate("hits", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["at"])
    return per_text.select("doc_id", "text_hash", "n_words", covered.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                           "items", "hits").withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(min_share).cast("decimal(9,6)") * F.col("n_words")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, n: int = 13, min_share: float = 0.05) -> DataFrame:
    """``docs`` without the contaminated ones; all others stay as they are."""
    bad = contamination_report(docs, benchmark, n, min_share).where("contaminated").select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    same = docs["doc_id"].eqNullSafe(bad["_id"]) & (F.xxhash64(docs["text"].cast("string")) == bad["_hash"])
    return docs.join(bad, same, "left_anti")
