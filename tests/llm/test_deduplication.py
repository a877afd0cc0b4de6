"""Near-duplicate groups and repeated strings against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from churnlens.llm import jaccard, repeats
from churnlens.llm.components import connected_components


def sets_of(texts, size):
    out = []
    for text in texts:
        words = re.findall(r"[^ \t\n\x0b\f\r]+", (text or "").lower())
        out.append({tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set()))
    return out


def groups_of(sets, percent):
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def varied_texts(seed):
    """Made-up texts: random words, one large family of near copies, exact copies, short, empty and null texts."""
    rng = random.Random(seed)
    word = lambda: "w%d" % rng.randrange(3000)
    base = [word() for _ in range(70)]
    texts = [" ".join(word() for _ in range(rng.randrange(1, 90))) for _ in range(40)]
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    return texts + [texts[0], texts[0].upper(), "a b", "A  b", "a", "", "  \n", None, None]


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_groups_match_brute_force(make_docs, size, percent):
    texts = varied_texts(size)
    got = {r["doc_id"]: r for r in jaccard.near_duplicates(make_docs(texts), size, percent).collect()}
    sets = sets_of(texts, size)
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i]["component_id"] for i in range(len(texts))] == groups_of(sets, percent)


def test_groups_of_very_few_words(make_docs):
    assert sorted(map(tuple, jaccard.near_duplicates(make_docs(["a b c", "a B\tc", "a c b"])).collect())) == [(0, 1, 0), (1, 1, 0), (2, 1, 2)]


def test_groups_of_an_empty_table(make_docs):
    assert jaccard.near_duplicates(make_docs([])).count() == 0


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 9)] + [(50, 50)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 109)} | {50: 50}


def repeated_texts():
    """Made-up texts with shared passages at different places, periodic text, exact copies, multi-byte characters."""
    rng = random.Random(5)
    make = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passage = make(60)
    texts = [make(rng.randrange(200)) + passage[: rng.randrange(60)] + make(20) + passage for _ in range(12)]
    return texts + [texts[3], "x" * 90, "short", "", None, passage + passage]


def expected_removal(texts, length, keep_first):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    seen, out = set(), []
    for doc_id, d in enumerate(data):
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            part = d[i : i + length]
            if part in seen if keep_first else counts[part] > 1:
                gone[i : i + length] = [True] * length
            seen.add(part)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out.append((doc_id, len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("keep_first", [True, False])
def test_removal_matches_brute_force(make_docs, keep_first):
    texts = repeated_texts()
    got = sorted(map(tuple, repeats.removal_report(make_docs(texts), 30, keep_first).collect()))
    assert got == expected_removal(texts, 30, keep_first)


def test_much_repeated_anchors_give_the_same_result(make_docs):
    docs = make_docs(repeated_texts())
    for keep_first in (True, False):
        found = []
        for limit in (1, 10_000):
            rows = repeats.repeated_stretches(docs, 30, keep_first, sorted_together=limit).collect()
            found.append({r["doc_id"]: repeats.covered(400, r["found"], 30).tolist() for r in rows})
        assert found[0] == found[1]


@pytest.mark.parametrize("limit", [1, 10_000])
def test_strings_that_different_texts_share_match_brute_force(make_docs, limit):
    texts = repeated_texts() + ["y" * 90, "A line that one text holds twice. " * 2]
    data = [(t or "").encode() for t in texts]
    holders = Counter(part for d in data for part in {d[i : i + 30] for i in range(len(d) - 29)})
    rows = repeats.repeated_stretches(make_docs(texts), 30, sorted_together=limit, across=True).collect()
    found = {r["doc_id"]: r["found"] for r in rows}
    for doc_id, d in enumerate(data):
        shared = {j for i in range(len(d) - 29) if holders[d[i : i + 30]] > 1 for j in range(i, i + 30)}
        assert set(repeats.covered(len(d), found.get(doc_id), 30).nonzero()[0].tolist()) == shared


def test_cut_texts_keep_other_columns(make_docs):
    passage = "é0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHI"
    docs = make_docs([passage + "one", "two" + passage, None, ""])
    got = repeats.without_repeats(docs, 40).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == [passage + "one", "two", None, ""]
    assert {r["found"] for r in got} == {"kept"} and got[0].asDict().keys() == set(docs.columns)
    assert repeats.without_repeats(make_docs([])).count() == 0
