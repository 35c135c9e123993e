"""Licence findings against plain word-by-word versions. All texts are made up."""

from __future__ import annotations

import re

import numpy as np

from contrail.llm.license_rules import phrase_rules, signature_rules
from contrail.llm.licenses import scan_licenses, uncontained
from tests.llm.rows import documents, some_words

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
TEXTS = {
    0: "Licensed under CC BY-NC 4.0.", 1: None, 2: "", 3: " ,;\n", 4: "CC\tby cc_By all rights\r\nreserved, All Rights Reserved",
    5: "Released under the MIT License.", 6: "accc by general public licensed", 7: "éall rights reserved all rights reservedé",
    8: "under the GNU General Public License, version 3.", 9: "(c) cc by", 10: "\x00cc\x7fby",
    11: " ".join([*some_words(30_000), "cc by", *some_words(30_000, 1), "All rights reserved."]),
    12: "Licensed under the Apache License, Version 2.0", 13: "GNU Lesser General Public License 2.1",
}


def test_phrases_equal_a_plain_search(spark):
    got = {r["doc_id"]: r for r in scan_licenses(documents(spark, TEXTS)).collect()}
    assert set(got) == set(TEXTS)
    for doc, text in TEXTS.items():
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                        if words[i : i + len(phrase.split())] == phrase.split())
        assert got[doc]["n_words"] == len(words)
        assert [(x["start"], x["label"]) for x in got[doc]["phrases"]] == places, doc


def test_stronger_findings_cover_weaker_ones(spark):
    got = {r["doc_id"]: [x["label"] for x in r["signatures"]] for r in scan_licenses(documents(spark, TEXTS)).collect()}
    assert got[0] == ["cc-by-nc-4.0"]
    assert got[5] == ["mit"]
    assert got[8] == ["gpl-3"]
    assert got[12] == ["apache-2.0"]
    assert got[13] == ["lgpl-2.1"]
    assert got[1] == got[2] == got[3] == []


def test_suppression_equals_comparing_all_pairs():
    rng = np.random.default_rng(1)
    ranks = np.array([1, 2, 2, 3, 3, 4])
    for _ in range(200):
        start = rng.integers(0, 12, 14)
        found = np.unique(np.column_stack([rng.integers(0, 6, 14), start, start + rng.integers(1, 8, 14)]), axis=0)

        def covered(x):
            for y in found:
                inside = y[1] <= x[1] and x[2] <= y[2]
                longer = (y[1], y[2]) != (x[1], x[2]) or y[0] < x[0]
                if inside and (ranks[y[0]] < ranks[x[0]] or ranks[y[0]] == ranks[x[0]] and longer):
                    return True
            return False

        assert sorted(map(tuple, uncontained(found, ranks))) == sorted(tuple(x) for x in found if not covered(x))


def test_every_rule_needs_its_words():
    """A rule's gate must be part of whatever the rule matches."""
    assert len(signature_rules()) > 200
    for rule in phrase_rules() + signature_rules():
        assert all(re.search(f"(?<![a-z]){word}(?![a-z])", rule.pattern.pattern) for word in rule.needs), rule.label


def test_empty_table(spark):
    assert scan_licenses(documents(spark, {0: "x"}).where("doc_id < 0")).count() == 0
