"""Aligned tokenizers against a version that goes through all pairs of tokens. All texts are made up."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from contrail.llm.alignment import align_tokenizers, byte_level_tokens
from tests.llm.rows import documents, some_words

TEXTS = {
    3: "Some text, with words.", 1: None, 2: "", 4: " ", 5: "  two  spaces ", 6: "a\n\tb\r\n c", 7: "<|endoftext|> <s> <0x41> <unk>",
    8: "▁x a▁b", 9: "naïve 漢字 🙂 é  ", 10: "Some text, with words.", 11: " ".join(some_words(4000)), 12: "\x00", 13: "text",
}


def plain_alignment(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    names = {i: x for x, i in a.get_vocab().items()}
    spell = dict(enumerate(byte_level_tokens([names[i] for i in range(len(names))]).to_pylist()))

    def piece(i):
        text = b.id_to_piece(i)
        return bytes([int(text[3:5], 16)]) if b.is_byte(i) else text.replace("▁", " ").encode()

    def spans(ids, token):
        found, at = [], 0
        for i in ids:
            found.append((i, at, at + len(token(i))))
            at = found[-1][2]
        return found

    links, rows = {}, {}
    for doc, text in texts.items():
        left = spans(a.encode(" " + text, add_special_tokens=False).ids, spell.get) if text else []
        right = spans(b.encode(text), piece) if text else []
        if text and {b"".join(spell[i] for i, *_ in left), b"".join(piece(i) for i, *_ in right)} != {(" " + text).encode()}:
            left, right = [], []
        ends = sorted({e for *_, e in left} & {e for *_, e in right})
        groups = [[[i for i, s, e in side if lo <= s and e <= hi] for side in (left, right)] for lo, hi in zip([0, *ends], ends)]
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        starts = 0
        links[doc] = []
        for i, s, e in left:
            while starts < len(right) and right[starts][2] <= s:
                starts += 1
            k = starts
            while k < len(right) and right[k][1] < e:
                links[doc].append((i, right[k][0]))
                k += 1
        rows[doc] = [len(left), len(right), len(groups), len(links[doc]), hashlib.sha256(text.encode()).hexdigest() if left else ""]
    counts = Counter(pair for found in links.values() for pair in set(found))
    most = defaultdict(int)
    for (i, _), n in counts.items():
        most[i] = max(most[i], n)
    return sorted((doc, *rows[doc][:4], sum(counts[p] == most[p[0]] for p in links[doc]), sum(counts[p] for p in links[doc]), rows[doc][4])
                  for doc in texts)


def test_repeated_rows_count_each(spark):
    docs = documents(spark, {1: "text", 2: "text"})
    got = align_tokenizers(docs.union(docs)).collect()
    assert [r["count_sum"] for r in got] == [4 * r["n_links"] for r in got]
    assert align_tokenizers(docs.where("doc_id < 0")).count() == 0
    assert align_tokenizers(documents(spark, {1: None})).first()["n_a"] == 0
