"""Finding licences and rights notices in documents.

Ordered signature rules are matched against a text's words. A text is only looked at
if it holds a word that some rule needs, and a rule is only tried if the text holds all
words that it needs. Of overlapping findings, one that lies within a finding of
stronger evidence, or within a longer one of the same rank, is dropped.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm import license_rules
from contrail.llm.arrow_text import slices
from contrail.llm.license_rules import CONFIDENCE, Rule, phrase_rules, signature_rules

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(license_rules)

#: What separates words: ASCII characters other than digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
FINDING = pa.struct([("label", pa.string()), ("rank", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])
SCHEMA = ("doc_id long, n_words long, phrases array<struct<label: string, rank: int, start: long, end: long>>, "
          "signatures array<struct<label: string, rank: int, start: long, end: long>>, score double")


def spaced_words(texts: pa.Array) -> pa.Array:
    """Each text's words, A-Z in lower case, with single spaces between them."""
    return pc.utf8_trim(pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(texts, "")), SEPARATORS, " "), " ")


def find_rules(text: str, rules: list[Rule]) -> np.ndarray:
    """``rule, start, end`` (in words) of every place that matches a rule."""
    present = set(text.split(" "))
    found = [(number, *match.span()) for number, rule in enumerate(rules) if rule.needs <= present
             for match in rule.pattern.finditer(text)]
    if not found:
        return np.empty((0, 3), np.int64)
    spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 32)
    rule, start, end = np.array(found, np.int64).T
    return np.column_stack([rule, np.searchsorted(spaces, start), np.searchsorted(spaces, end) + 1])


def uncontained(found: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The findings, in order, that lie in none of a stronger rank and in no longer one
    of their own. Of equal ones with one rank, the first rule's stays."""
    rule, start, end = found.T
    found = found[np.lexsort((rule, -end, start))]
    rule, start, end = found.T
    rank, keep = ranks[rule], np.ones(len(found), bool)
    for r in np.unique(rank):
        at = np.flatnonzero(rank == r)
        reach = np.maximum.accumulate(end[at])  # how far findings of this rank that began by here go
        keep[at[1:]] &= end[at[1:]] > reach[:-1]
        weaker = np.flatnonzero(rank > r)
        before = np.searchsorted(start[at], start[weaker], side="right") - 1
        keep[weaker] &= (before < 0) | (end[weaker] > reach[before])
    return found[keep]


def _scan(phrases: list[Rule], signatures: list[Rule]):
    # A rule's longest word decides whether a text is looked at.
    gate = "(^| )({})( |$)".format("|".join(sorted({max(r.needs, key=len) for r in phrases + signatures})))
    ranks = np.array([r.rank for r in signatures])

    def listed(rules: list[Rule], found: np.ndarray) -> list[dict]:
        return [{"label": rules[r].label, "rank": rules[r].rank, "start": a, "end": b} for r, a, b in found.tolist()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = spaced_words(batch["text"])
            n_words = pc.add(pc.count_substring(texts, " "), pc.cast(pc.not_equal(texts, ""), pa.int32()))
            base, more, score = ([[] for _ in texts], [[] for _ in texts], np.zeros(len(texts)))
            for i in np.flatnonzero(pc.match_substring_regex(texts, gate)):
                text = texts[i].as_py()
                places = find_rules(text, phrases)
                base[i] = listed(phrases, places[np.lexsort((places[:, 2], places[:, 1]))])
                more[i] = listed(signatures, uncontained(find_rules(text, signatures), ranks))
                score[i] = max((CONFIDENCE[x["rank"]] for x in base[i] + more[i]), default=0.0)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pc.cast(n_words, pa.int64()), pa.array(base, pa.list_(FINDING)), pa.array(more, pa.list_(FINDING)),
                pa.array(score)], ["doc_id", "n_words", "phrases", "signatures", "score"])
    return run


def scan_licenses(docs: DataFrame, phrases: list[Rule] | None = None, signatures: list[Rule] | None = None) -> DataFrame:
    """One row for each row of ``docs(doc_id, text, ...)``: ``doc_id, n_words``, and its
    findings as arrays of ``(label, rank, start, end)`` with places in words, the end
    exclusive.

    ``phrases`` holds every place of the phrase rules, ``signatures`` what is left of the
    signature rules' findings after suppression. ``score`` is the confidence of the
    strongest finding, 0 without any. Null, empty and blank texts have no words and no
    findings; repeated rows, rows without ``doc_id`` and other columns are allowed.
    """
    scan = _scan(phrase_rules() if phrases is None else phrases, signature_rules() if signatures is None else signatures)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        scan, SCHEMA)
