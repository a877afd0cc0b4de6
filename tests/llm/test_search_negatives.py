"""Ranked search and hard negatives against plain computations on small made-up tables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from churnlens.llm import negatives, search


def terms_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs: list[tuple], items: list[tuple], k: int) -> dict[int, list[tuple]]:
    found = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    held = [c for _, c in found if c]
    total, terms = len(held), sum(c.total() for c in held)
    with_term = Counter(t for c in held for t in c)
    out = {}
    for item_id, text in items:
        rows = []
        for doc_id, counts in found:
            m = 75 + 25 * counts.total() * total // max(terms, 1)
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * with_term[t] + 1))) * (1_000_000_000 * counts[t] // (1000 * counts[t] + 12 * m))
                for t in terms_of(text) if counts[t]
            )
            if score > 0 and doc_id is not None:
                rows.append((-score, doc_id))
        out[item_id] = [(rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(rows)[:k], 1)]
    return out


def test_search_matches_plain_ranking(spark, monkeypatch):
    rng = random.Random(3)
    word = lambda: rng.choice(["the", "Of", "ñandú", "İx", "42", "a", "b", "café", "zeta", "eta", "mu"]) + rng.choice(["", "", "s", "Z9"])
    texts = [rng.choice([" ", "-", "\n"]).join(word() for _ in range(rng.randint(0, 40))) for _ in range(150)]
    texts += [texts[5]] * 40 + [None, "", "...", "the " * 3000, " ".join(reversed(texts[7].split()))]
    docs = [(i * 3 % 1009, t) for i, t in enumerate(texts)] + [(None, texts[5])]
    items = [(i, " ".join(word() for _ in range(6))) for i in range(12)] + [(20, texts[5]), (21, None), (22, "nowhere"), (23, "the the THE")]
    frame = spark.createDataFrame([(*d, 1, "kept") for d in docs], "doc_id long, text string, n long, bag string").repartition(5)
    wanted = plain_search(docs, items, 7)
    for block_items in (5_000, 4):
        monkeypatch.setattr(search, "BLOCK_ITEMS", block_items)
        monkeypatch.setattr(search, "SCORES_HELD", 500)
        got = defaultdict(list)
        asked = spark.createDataFrame([(*i, 0) for i in items + items[:2]], "item_id long, text string, score long")
        for r in search.ranked_search(frame, asked, k=7).orderBy("item_id", "rank").collect():
            got[r["item_id"]].append((r["rank"], r["doc_id"], r["score"]))
        assert dict(got) == {i: rows for i, rows in wanted.items() if rows}
    assert search.ranked_search(frame.where("false"), asked).count() == 0
    assert search.ranked_search(frame, asked.where("false")).count() == 0


def test_long_texts_are_cut_between_terms(monkeypatch):
    monkeypatch.setattr(search, "PIECE", re.compile(rb"(?s).{1,7}[0-9a-z\x80-\xff]*"))
    text = "One two  three, fourteen ... ñandúes\nsix7 " * 5
    assert {t.decode(): n for t, n in search.term_counts(text).items()} == Counter(terms_of(text))


def plain_negatives(rows: list[tuple], anchors: set[int], positives: int, count: int) -> set[tuple]:
    whole = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v in rows}
    dot = lambda a, b: sum(x * y for x, y in zip(whole[a][1], whole[b][1]))
    out = set()
    for a in anchors & whole.keys():
        scored = sorted((-dot(a, b), b) for b in whole if b != a and len(whole[a][1]) == len(whole[b][1]))
        for s, p in [(-s, b) for s, b in scored if whole[b][0] == whole[a][0]][:positives]:
            near = [(b, -t) for t, b in scored if whole[b][0] != whole[a][0] and 50 * s <= -100 * t <= 95 * s]
            out |= {(a, p, rank, b, s, t) for rank, (b, t) in enumerate(near[:count], 1)}
    return out


def test_hard_negatives_match_plain_search(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 24)) / 5
    rows = [(i, int(rng.integers(4)), (centres[i % 12] + rng.normal(size=24) / 9).tolist()) for i in range(600)]
    rows += [(i, i % 3, rows[2][2]) for i in range(600, 640)]  # copies: many equal scores
    rows += [(700, 1, [0.0] * 24), (710, 1, [0.5, 0.25]), (711, 2, [0.5, 0.125]), (712, 1, [0.5, 0.5]), (720, 9, rows[4][2])]
    odd = [(730, 1, None), (740, None, rows[0][2]), (None, 1, rows[0][2]), (750, 1, [None] * 24), (760, 1, [math.nan] * 24), (770, 2, [math.inf] * 24), (780, 2, []), (790, 2, [1e30] * 24)]
    schema = "vec_id long, label int, embedding array<float>, vector string, score string"
    frame = spark.createDataFrame([(*r, "kept", "kept") for r in rows + odd + rows[:3]], schema).repartition(4)
    wanted = plain_negatives(rows, {i for i, *_ in rows if i % 10 == 0}, 5, 3)
    assert len(wanted) > 500
    for values, anchors in ((1 << 19, 1024), (2000, 30)):
        monkeypatch.setattr(negatives, "BLOCK_VALUES", values)
        monkeypatch.setattr(negatives, "BLOCK_ANCHORS", anchors)
        found = negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0)
        got = [(r["anchor_id"], r["positive_id"], r["rank"], r["negative_id"], r["positive_score"], r["negative_score"]) for r in found.collect()]
        assert len(got) == len(set(got)) and set(got) == wanted
    assert negatives.hard_negatives(frame.where("false"), F.col("vec_id") % 10 == 0).count() == 0


def test_code_bounds_hold_and_exclude_rows(spark):
    rng = np.random.default_rng(6)
    vectors = rng.integers(-90, 90, (400, 64))
    rows = spark.createDataFrame([(i, 0, v.tolist()) for i, v in enumerate(vectors)], "id long, label long, vector array<long>")
    block = negatives.Block(negatives.coded(rows.coalesce(1)).toArrow(), 64)
    scores, every = block.vectors @ block.vectors.T, np.arange(400)
    excluded = 0
    for anchor in range(50):
        low, high = block.bounds(block.vectors[anchor], every)
        assert np.all(low <= scores[anchor]) and np.all(scores[anchor] <= high)
        excluded += (high < 0.6 * scores[anchor, anchor]).sum()
    assert excluded > 0.5 * 50 * 400
