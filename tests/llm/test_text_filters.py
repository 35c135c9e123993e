from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from contrail.llm import decontamination
from contrail.llm.boilerplate import remove_boilerplate
from contrail.llm.decontamination import contamination_report, remove_contaminated
from contrail.llm.preferences import format_preferences
from tests.llm.rows import documents, some_words


def words(text):
    return re.findall("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def windows(text):
    found = words(text)
    return {tuple(found[i : i + 13]) for i in range(max(1, len(found) - 12))} if found else set()


@pytest.mark.parametrize("broadcast_windows", [decontamination.BROADCAST_WINDOWS, -1])
def test_contamination_matches_a_search_window_by_window(spark, monkeypatch, broadcast_windows):
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", broadcast_windows)
    item = some_words(30, seed=1)
    items = {1: " ".join(item), 2: "Só FEW words, é", 3: "", 4: None, 5: " ".join(item[:13]), 10: "... !"}
    filler = some_words(400, seed=2)
    texts = {
        0: " ".join(filler), 1: " ".join(filler + item[3:18]), 2: " ".join(filler[:40] + item[:20] + filler[:9] + item[5:]),
        3: "x;só few WORDS é", 4: None, 5: "", 6: " ".join(item[:12]), 7: "só few words É", 8: " ".join(item).upper() + " end",
    }
    expected = {}
    for i, text in texts.items():
        found, hit, named = words(text), set(), set()
        for item_id, item_text in items.items():
            for w in windows(item_text):
                for at in range(len(found) - len(w) + 1):
                    if tuple(found[at : at + len(w)]) == w:
                        hit.update(range(at, at + len(w)))
                        named.add(str(item_id))
        expected[i] = (len(found), len(hit), sorted(named), bool(hit) and 20 * len(hit) >= len(found))
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    docs = documents(spark, texts)
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in contamination_report(docs, benchmark).collect()}
    assert got == expected
    kept = remove_contaminated(docs, benchmark)
    assert {r.doc_id for r in kept.collect()} == {i for i, e in expected.items() if not e[3]}
    assert kept.columns == docs.columns
    assert remove_contaminated(docs, benchmark.limit(0)).count() == len(texts)
    assert contamination_report(docs.limit(0), benchmark).count() == 0


def test_lines_on_many_sites_stay_in_one_document_only(spark):
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    texts = {i: f"own line {i}\n  All rights reserved \n\nend {i}" for i in range(12)}
    texts |= {20 + i: "one site only" for i in range(30)} | {60: None, 61: "", 62: "All rights reserved"}
    sources = {i: f"site{i}" for i in range(12)} | {62: None}
    docs = documents(spark, texts, sources)
    got = remove_boilerplate(docs, min_sites=10)
    assert got.columns == [*docs.columns, "n_lines_removed"]
    rows = {r.doc_id: (r.text, r.n_lines_removed) for r in got.collect()}
    assert rows[0] == (texts[0], 0)
    assert all(rows[i] == (f"own line {i}\n\nend {i}", 1) for i in range(1, 12))
    assert all(rows[20 + i] == ("one site only", 0) for i in range(30))
    assert rows[60] == (None, 0) and rows[61] == ("", 0) and rows[62] == ("", 1)
    assert {r.n_lines_removed for r in remove_boilerplate(docs, min_sites=13).collect()} == {0}
    assert remove_boilerplate(docs.limit(0)).count() == 0


def test_repeated_lines_on_a_few_of_the_sites_are_removed(spark):
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    passage = " ".join(some_words(60, seed=3))
    texts = {i: f"own line {i}\nReleased under the MIT License." for i in range(10)}
    texts |= {20 + i: f"own line {20 + i}\n{passage}" for i in range(20)} | {50 + i: "two sites only" for i in range(9)}
    sources = {i: f"site{i % 8}" for i in range(10)} | {50 + i: f"site{i % 2}" for i in range(9)}
    sources |= {20 + i: f"site{max(0, i - 17)}" for i in range(20)}  # most copies on one site
    rows = {r.doc_id: r.text for r in remove_boilerplate(documents(spark, texts, sources)).collect()}
    firsts = {0, 20, *range(50, 59)}
    assert rows == {i: text if i in firsts else f"own line {i}" for i, text in texts.items()}


def test_removed_lines_equal_a_plain_search(spark):
    """Lines with Windows line ends and other white space around them, on one to four sites."""
    rng = random.Random(5)
    lines = ["notice", "notice\r", " notice\t", "", "\r", "\u00a0", "Notice", "on two sites", *some_words(6, seed=4)]
    texts = {i: "\n".join(rng.choice(lines) for _ in range(rng.randint(0, 6))) for i in range(60)} | {90: None, 91: ""}
    sources = {i: f"site{rng.randint(0, 3)}" for i in range(60)}
    sites, first, expected = defaultdict(set), {}, {}
    for i in sorted(texts):
        for at, line in enumerate((texts[i] or "").split("\n")):
            sites[line.strip()].add(sources.get(i, "a"))
            first.setdefault(line.strip(), (i, at))
    for i, text in texts.items():
        kept = [line for at, line in enumerate((text or "").split("\n"))
                if not line.strip() or len(sites[line.strip()]) < 3 or first[line.strip()] == (i, at)]
        expected[i] = None if text is None else "\n".join(kept)
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    assert {r.doc_id: r.text for r in remove_boilerplate(documents(spark, texts, sources)).collect()} == expected


def test_preferences_render_the_shared_turns_once(spark):
    # Chat turns made up for this test.
    schema = "pair_id long, turn int, role string, text string, block int"
    shared = [(1, 0, "system", "be brief", 0), (1, 1, "user", "hello", 0)]
    chosen = [*shared, shared[1], (1, 2, "assistant", "hi", 0), (1, 300, "user", None, 0), (2, 0, "user", "same", 0), (3, 0, None, "x", 0),
              (None, 0, "user", "lost", 0), (4, None, "user", "lost", 0)]
    rejected = [*shared, (1, 2, "assistant", "go away", 0), (2, 0, "user", "same", 0)]
    made = format_preferences(spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema))
    rows = {(r.pair_id, r.block): r for r in made.collect()}
    assert set(rows) == {(1, 0), (2, 0), (3, 0)}
    assert rows[1, 0].prompt == "<|system|>\nbe brief<|end|>\n<|user|>\nhello<|end|>\n"
    assert [tuple(s) for s in rows[1, 0].chosen] == [("<|assistant|>\n", False), ("hi<|end|>\n", True), ("<|user|>\n<|end|>\n", False)]
    assert [tuple(s) for s in rows[1, 0].rejected] == [("<|assistant|>\n", False), ("go away<|end|>\n", True)]
    assert rows[2, 0].prompt == "<|user|>\nsame<|end|>\n" and rows[2, 0].chosen == rows[2, 0].rejected == []
    assert rows[3, 0].prompt == "" and [s.text for s in rows[3, 0].chosen] == ["<||>\nx<|end|>\n"]


def test_preferences_equal_rendering_turn_by_turn(spark):
    """Made-up chats of up to 600 turns, whole and in blocks."""
    rng = random.Random(2)
    sides = {}
    for pair in range(40):
        chosen = [(rng.randint(0, 3000), rng.choice(["user", "assistant"]), f"text {rng.randint(0, 99)}") for _ in range(rng.choice([0, 3, 600]))]
        chosen = sorted({turn: (turn, role, text) for turn, role, text in chosen}.values())
        cut = rng.randint(0, len(chosen))
        sides[pair] = chosen, chosen[:cut] + [(turn, role, text + "!") for turn, role, text in chosen[cut:][: rng.randint(0, 9)]]

    def table(side):
        return spark.createDataFrame([(pair, *turn) for pair, both in sides.items() for turn in both[side]], "pair_id long, turn int, role string, text string")

    def render(turns):
        return "".join(f"<|{role}|>\n{text}<|end|>\n" for _, role, text in turns)

    for max_turns in (4096, 100):
        got = defaultdict(lambda: ["", "", ""])
        blocks = format_preferences(table(0), table(1), max_turns).orderBy("pair_id", "block").collect()
        for r in blocks:
            for k, part in enumerate((r.prompt, "".join(s.text for s in r.chosen), "".join(s.text for s in r.rejected))):
                got[r.pair_id][k] += part
        assert (len(blocks) == len(got)) == (max_turns == 4096)
        for pair, (chosen, rejected) in sides.items():
            n = next((i for i, (a, b) in enumerate(zip(chosen, rejected)) if a != b), min(len(chosen), len(rejected)))
            if chosen or rejected:
                assert got[pair] == [render(chosen[:n]), render(chosen[n:]), render(rejected[n:])]
