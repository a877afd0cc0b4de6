"""Find benchmark items in documents, small edits included.

An item of ``m`` bytes may differ from its copy by ``k`` edits. Cut into
``k + 1`` pieces, at least one piece is then unchanged, so every copy shows up
as an exact piece hit; the places around hits are verified with Myers'
bit-parallel edit distance. Letter case (A to Z) and the width of white space
don't count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.hashing import LOWER, NOT_SPACE, RangeHasher, texts
from churnlens.llm.staging import Workspace

#: Bytes of items that are searched for in one pass over the documents.
BLOCK_BYTES = 1 << 23
#: Longest prefix of a piece that is looked up by its hash.
PROBE = 16
_MATCHES = "doc_id long, item_id long, distance int, start long, length long"


def normalise(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes with every run of white space as one space, new offsets, and where each byte came from."""
    data = LOWER[data]
    space = ~NOT_SPACE[data]
    keep = np.ones(len(data), bool)
    keep[1:] = ~(space[1:] & space[:-1])
    keep[offsets[:-1][offsets[:-1] < len(data)]] = True
    data = np.where(space, np.uint8(32), data)[keep]
    return data, np.concatenate(([0], np.cumsum(keep)))[offsets], np.flatnonzero(keep)


def edit_search(item: bytes, text: bytes, budget: int) -> tuple[int, int] | None:
    """Least edit distance of ``item`` to any part of ``text`` and the end of the first such part; None beyond ``budget``."""
    at: dict[int, int] = {}
    for i, c in enumerate(item):
        at[c] = at.get(c, 0) | 1 << i
    ones = (1 << len(item)) - 1
    last = 1 << (len(item) - 1)
    plus, minus, distance, best = ones, 0, len(item), (budget + 1, 0)
    for j, c in enumerate(text):
        match = at.get(c, 0)
        diagonal = (((match & plus) + plus) ^ plus) | match | minus
        up, down = minus | ~(diagonal | plus) & ones, plus & diagonal
        distance += bool(up & last) - bool(down & last)
        up, down = up << 1 & ones, down << 1 & ones
        plus, minus = down | ~(diagonal | up) & ones, up & diagonal
        if distance < best[0]:
            best = (distance, j + 1)
    return best if best[0] <= budget else None


@dataclass
class Items:
    """Items to search for, with a lookup from the hashes of their pieces' first bytes."""

    ids: list[int]
    texts: list[bytes]
    budgets: list[int]
    #: Probe length -> sorted hashes, with the item and the offset of the piece of each.
    probes: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, rows: list[tuple[int, str]], error_rate: float) -> Items:
        ids, kept, budgets, pieces = [], [], [], {}
        for item_id, text in rows:
            data = np.frombuffer((text or "").encode(), np.uint8)
            data = normalise(data, np.array([0, len(data)]))[0].tobytes().strip()
            if not data:
                continue
            budget = int(len(data) * error_rate)
            cuts = [i * len(data) // (budget + 1) for i in range(budget + 2)]
            size = min(PROBE, *(b - a for a, b in zip(cuts, cuts[1:]))) if budget else min(PROBE, len(data))
            pieces.setdefault(size, []).extend((data[a : a + size], len(ids), a) for a in cuts[:-1])
            ids.append(item_id), kept.append(data), budgets.append(budget)
        probes = {}
        for size, found in pieces.items():
            joined = np.frombuffer(b"".join(p[0] for p in found), np.uint8)
            starts = np.arange(len(found)) * size
            hashes = np.concatenate([RangeHasher(joined[a : a + size]).windows(size) for a in starts])
            order = np.argsort(hashes)
            probes[size] = (hashes[order], np.array([p[1] for p in found])[order], np.array([p[2] for p in found])[order])
        return cls(ids, kept, budgets, probes)

    def hits(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items with an unchanged piece somewhere in ``data``, and where the item would start."""
        hasher, items, starts = RangeHasher(data), [], []
        for size, (hashes, item, offset) in self.probes.items():
            if len(data) < size:
                continue
            here = hasher.windows(size)
            coarse = np.zeros(1 << 20, bool)
            coarse[hashes >> np.uint64(44)] = True
            place = np.flatnonzero(coarse[here >> np.uint64(44)])
            low, high = np.searchsorted(hashes, here[place], "left"), np.searchsorted(hashes, here[place], "right")
            many = high - low
            entry = np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            items.append(item[entry])
            starts.append(np.repeat(place, many) - offset[entry])
        return (np.concatenate(items), np.concatenate(starts)) if items else (np.zeros(0, int), np.zeros(0, int))

    def search(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Text, item, distance, start and end of the best copy of each item in each normalised text."""
        item, start = self.hits(data)
        text = np.searchsorted(offsets, np.clip(start + np.array([len(t) // 2 for t in self.texts] + [0])[item], 0, len(data) - 1), "right") - 1
        order = np.lexsort((start, item, text))
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        low = high = 0
        key = None
        for t, i, s in [*zip(text[order].tolist(), item[order].tolist(), start[order].tolist()), (-1, -1, 0)]:
            if key == (t, i) and s - self.budgets[i] <= high:
                high = s + len(self.texts[i]) + self.budgets[i]
                continue
            if key:
                self._verify(key, low, high, data, offsets, best)
            if t >= 0:
                key, low, high = (t, i), s - self.budgets[i], s + len(self.texts[i]) + self.budgets[i]
        for (t, i), (distance, a, b) in best.items():
            yield t, i, distance, a, b

    def _verify(self, key, low, high, data, offsets, best) -> None:
        t, i = key
        low, high = max(low, int(offsets[t])), min(high, int(offsets[t + 1]))
        found = edit_search(self.texts[i], data[low:high].tobytes(), self.budgets[i])
        if found and (key not in best or found[0] < best[key][0]):
            end = low + found[1]
            best[key] = (found[0], max(low, end - len(self.texts[i])), end)


def find_items(docs: DataFrame, items: DataFrame, error_rate: float = 0.06) -> DataFrame:
    """Documents that hold a benchmark item, one row for each document and item.

    ``distance`` is the number of edits, in bytes; ``start`` and ``length`` are
    the bytes of the text where the copy lies, to within the edits. Items
    without text match nothing. Items are searched for in blocks of bounded
    size, each in one pass over all documents.
    """
    workspace = Workspace(docs.sparkSession, "decontaminate")
    items = items.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found.append(workspace.write(_search(docs, Items.build([tuple(r) for r in rows], error_rate)), f"block{block}"))
    out = found[0]
    for more in found[1:]:
        out = out.unionAll(more)
    return out


def _search(docs: DataFrame, items: Items) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column("doc_id"), []
            for run in texts(batch.column("text")):
                data, offsets, origin = normalise(run.data, run.offsets)
                if not len(data):
                    continue
                for text, item, distance, a, b in shared.value.search(data, offsets):
                    start = int(origin[a] - run.offsets[text])
                    length = int(origin[b - 1] + 1 - run.offsets[text]) - start
                    rows.append((ids[run.rows.start + text].as_py(), shared.value.ids[item], distance, start, length))
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in _MATCHES.split(", ")])

    return docs.mapInArrow(search, _MATCHES)


def without_items(docs: DataFrame, items: DataFrame, error_rate: float = 0.06) -> DataFrame:
    """``docs`` without the documents that hold an item."""
    return docs.join(find_items(docs, items, error_rate).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
