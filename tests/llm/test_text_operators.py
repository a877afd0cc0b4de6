"""Toxicity, benchmark search, licence scan and packing on small made-up texts."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from churnlens.llm import decontaminate, licenses, packing, toxicity


@pytest.fixture(scope="module")
def word_tokenizer(tokenizer_dir):
    return os.path.join(tokenizer_dir, "word_bpe_49k.json")


def test_toxicity_finds_unseen_texts_and_inflections(spark, make_docs):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice(["la", "mo", "ti", "re", "no"]) for _ in range(rng.randrange(1, 4)))
    plain = [" ".join(word() for _ in range(40)) for _ in range(300)]
    toxic = [f"{t} grumpf{rng.choice('abcdefgh')} {word()}" for t in plain[:100]]  # a made-up insult with endings
    texts = toxic + plain[100:] + ["Grumpfz lamo", None, ""]
    docs = make_docs(texts)
    labels = spark.createDataFrame([(i, int(i < 100), "x") for i in range(300) if i % 3], "doc_id long, toxic int, text string")
    model = toxicity.fit(docs, labels)
    score = dict(docs.select("doc_id", toxicity.score(model)).collect())
    assert all((score[i] >= 0.5) == (i < 100) for i in range(0, 300, 3))
    assert score[300] >= 0.5 and score[301] == score[302] < 0.5


def test_toxicity_without_labels_or_texts(spark, make_docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r[0] for r in make_docs(["a", None]).select(toxicity.score(toxicity.fit(make_docs(["a", None]), labels))).collect()} == {0.5}
    assert len(toxicity.fit(make_docs([]), labels).seen) == 0


def edit_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_edit_search_matches_the_plain_recurrence():
    rng = random.Random(4)
    make = lambda n: bytes(rng.choice(b"abc") for _ in range(n))
    for _ in range(300):
        item, text = make(rng.randrange(1, 90)), make(rng.randrange(1, 60))
        found = decontaminate.edit_search(item, text, len(item))
        assert (found[0] if found else len(item)) == edit_distance(item, text)


def test_edited_items_are_found_and_others_are_not(spark, make_docs):
    item = "the quick brown fox jumps over the lazy dog while seven wizards mix a potent brew of herbs and wine tonight"
    edited = item.replace("brown", "brawn").replace("seven", "sevven").replace(" ", "\n  ", 3).upper()
    texts = ["before " + item + " after", "x " * 500 + edited, item[:50], None, "", item.replace("wizards", "doctors of law")]
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "no such words at all here")], "item_id long, text string")
    rows = decontaminate.find_items(make_docs(texts), items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["distance"]) for r in rows) == [(0, 1, 0), (1, 1, 2)]
    start, length = next((r["start"], r["length"]) for r in rows if r["doc_id"] == 0)
    assert texts[0][start : start + length] == item
    assert sorted(r["doc_id"] for r in decontaminate.without_items(make_docs(texts), items).collect()) == [2, 3, 4, 5]
    assert decontaminate.find_items(make_docs(texts), items.where("false")).count() == 0


def test_licence_phrases_and_quotes(make_docs):
    grant = licenses.TEMPLATES[1][1].replace("without restriction", "with no restriction at all")
    texts = ["MIT-License, the mit license", "x " + grant + " y", "apache license general public license", "mit the license", None, "General\nPublic"]
    got = [tuple(r)[1:7] for r in licenses.find_licenses(make_docs(texts)).orderBy("doc_id").collect()]
    assert got[0] == (5, 2, 0, 3, "mit", "mit")
    assert got[1][1:] == (0, None, None, "", "mit")
    assert got[2] == (5, 2, 0, 2, "apache,gpl", "apache,gpl")
    assert [g[1:] for g in got[3:]] == [(0, None, None, "", "")] * 3
    assert licenses.find_licenses(make_docs([])).count() == 0


def test_words_encode_as_whole_texts_do(word_tokenizer):
    known, whole = packing.WordEncoder(word_tokenizer), Tokenizer.from_file(word_tokenizer)
    texts = ["don't IT'S 12ab L'été, STRASSE… ΣΑΣ İx a_b x² \t a\x1cb", "é é <|endoftext|> |cut| `a` {b}", "中文 abc, ,x ...", ""]
    for text in texts:
        ids = b"".join(known[w] for w in text.replace("\n", " ").split(" "))
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_packing_keeps_every_token_once(make_docs, word_tokenizer):
    rng = random.Random(3)
    texts = ["word " * rng.choice([1, 3, 30, 31, 60, 64, 200]) for _ in range(200)] + [None, ""]
    rows = packing.pack(make_docs(texts), word_tokenizer, 64).collect()
    tokenizer = Tokenizer.from_file(word_tokenizer)
    for doc_id, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        pieces = sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows if r["doc_id"] == doc_id)
        cut = [ids[at : at + 64] for at in range(0, len(ids), 64)]
        assert pieces == [(i, 64 * i, len(c), zlib.crc32(c.tobytes())) for i, c in enumerate(cut)]
    places: dict[int, list] = {}
    for r in rows:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for sequence in places.values():
        at = 0
        for offset, length in sorted(sequence):
            assert offset == at
            at += length
        assert at <= 64
    assert len(places) <= -(-sum(r["length"] for r in rows) // 64) * 1.1 + 1
    assert packing.pack(make_docs([]), word_tokenizer, 64).count() == 0


def _fewest(pieces: tuple[int, ...], rooms: tuple[int, ...], capacity: int) -> int:
    """Fewest sequences for the pieces, by trying every place."""
    if not pieces:
        return len(rooms)
    first, rest = pieces[0], pieces[1:]
    tried = {_fewest(rest, (*rooms[:i], r - first, *rooms[i + 1 :]), capacity) for i, r in enumerate(rooms) if r >= first}
    return min(tried | {_fewest(rest, (*rooms, capacity - first), capacity)})


def test_packing_program_fills_sequences():
    rng = np.random.default_rng(5)
    for _ in range(20):
        pieces = np.sort(rng.integers(1, 13, 7))[::-1].tolist()
        plan = packing.plan_packing({n: pieces.count(n) for n in pieces}, 12)
        assert _fewest(tuple(pieces), (), 12) <= plan.sequences <= _fewest(tuple(pieces), (), 12) + 1
        filled = np.zeros(plan.sequences, int)
        for n in set(pieces):
            np.add.at(filled, plan.place(np.full(pieces.count(n), n), np.arange(pieces.count(n)))[0], n)
        assert filled.max() <= 12 and filled.sum() == sum(pieces)
    short, even = np.minimum(1 + rng.exponential(60, 5000).astype(int), 255), rng.integers(1, 256, 5000)
    for drawn, above in (short, 1.001), (even, 1.03):
        lengths, counts = np.unique(drawn, return_counts=True)
        found, left = packing.configured(dict(zip(lengths.tolist(), counts.tolist())), 256)
        used, rest = (sum(times for _, times in part) for part in (found, packing.best_fit(left, 256)))
        assert rest < 0.25 * used and used + rest <= above * -(-int(lengths @ counts) // 256)
