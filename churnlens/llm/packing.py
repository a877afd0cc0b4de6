"""Pack tokenized documents into as few fixed-length sequences as possible.

Lengths are integers up to the sequence length, so the corpus is described by
a histogram of bounded size, whatever the number of documents. The fractional
configuration program over that histogram (how often to use each combination
of lengths that fits one sequence) is solved with multiplicative weights: each
round prices the lengths, and a knapsack dynamic program finds the combinations
worth most at those prices. The solution is rounded and what it leaves is solved
again; the last few pieces, which no full combination fits, are packed
best-fit decreasing. The plan is then applied to the pieces in one distributed
pass: a piece's rank among the pieces of its length decides its sequence and
its place there.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from churnlens.llm.staging import Workspace

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Distinct words a task remembers the ids of before it starts afresh.
WORDS_HELD = 400_000


class WordEncoder(dict):
    """Token ids of space-separated words, as little-endian bytes, each encoded once.

    For tokenizers that lower-case, drop white space, split letters from other
    characters and map bytes to printable characters before their BPE model.
    Words of letters, with or without plain punctuation after them, go straight
    to that model, which takes a quarter of the time; all others go through the
    whole tokenizer.
    """

    _plain = re.compile(r"([^\W\d_]+)([!-&(-/:;=>?@\[-`{}~]*)")
    _printable = {b: c for c, b in enumerate(b for b in range(256) if not (33 <= b < 127 or 161 <= b < 173 or b >= 174))}
    _printable = {b: 256 + c for b, c in _printable.items()}

    def __init__(self, path: str):
        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():
            parts = (word,)
        elif (plain := self._plain.fullmatch(word)) and plain[1].isalpha():
            parts = plain.groups()
        else:
            parts = ()
        if parts and word.isascii():
            ids = [t.id for p in parts if p for t in self.model.tokenize(p.lower())]
        elif parts and is_normalized("NFC", word) and not ("\u0130" in word or "\u03a3" in word):
            shown = [p.lower().encode().decode("latin-1").translate(self._printable) for p in parts if p]
            ids = [t.id for p in shown for t in self.model.tokenize(p)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        self[word] = found = np.array(ids, "<u4").tobytes()
        return found


def token_pieces(docs: DataFrame, tokenizer_path: str, sequence_length: int = 2048, end_id: int = 0) -> DataFrame:
    """Cut every document's token ids, end id included, into pieces of at most ``sequence_length``.

    Null text counts as empty and gives one piece holding the end id alone.
    See ``WordEncoder`` for the tokenizers that this is for.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordEncoder(tokenizer_path)
        end, step = int(end_id).to_bytes(4, "little"), 4 * sequence_length
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                if len(known) > WORDS_HELD:
                    known.clear()
                words = (text.as_py() or "").replace("\n", " ").split(" ")
                ids = b"".join([known[w] for w in words]) + end
                for at in range(0, len(ids), step):
                    part = ids[at : at + step]
                    rows.append((doc_id, at // step, at // 4, len(part) // 4, zlib.crc32(part)))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in PIECES.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


@dataclass
class Plan:
    """Runs of equal-length pieces: where each run starts and how its pieces are laid out."""

    length: np.ndarray
    first_rank: np.ndarray
    first_sequence: np.ndarray
    per_sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the piece with the given rank among those of its length."""
        shift = 1 << 44
        run = np.searchsorted(self.length * shift + self.first_rank, length * shift + rank, side="right") - 1
        nth = rank - self.first_rank[run]
        each = self.per_sequence[run]
        return self.first_sequence[run] + nth // each, self.offset[run] + nth % each * length


def best_fillings(worth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack by dynamic programming: for every room the largest total worth, and a length to start with.

    ``worth`` holds the price of each length, 0 for those that don't occur.
    """
    best, choice = np.zeros(len(worth)), np.zeros(len(worth), int)
    for room in range(1, len(worth)):
        total = worth[: room + 1] + best[room::-1]
        choice[room] = pick = int(total.argmax())
        best[room] = total[pick]
    return best, choice


def priced_combinations(lengths: np.ndarray, price: np.ndarray, capacity: int, least: float = 0.999) -> Iterator[dict[int, int]]:
    """For every length the combination worth most that holds it, if that reaches ``least`` of the best of all."""
    worth = np.zeros(capacity + 1)
    worth[lengths] = price
    best, choice = best_fillings(worth)
    total = price + best[capacity - lengths]
    known, picks = set(lengths.tolist()), choice.tolist()
    for n in lengths[total >= least * total.max()].tolist():
        used, room = {n: 1}, capacity - n
        while room and (pick := picks[room]):
            if pick in known:  # any other choice is room that stays empty
                used[pick] = used.get(pick, 0) + 1
            room -= pick
        yield used


def fractional_cover(left: dict[int, int], capacity: int, rounds: int, rate: float = 0.02) -> dict[tuple, float]:
    """Combinations and how often to use each, covering the histogram approximately at least cost.

    A length's price starts as its share of a sequence, at which only full
    sequences are worth 1. Every round multiplies it down by how much of the
    demand the combinations chosen so far serve, so lengths still short become dear.
    """
    lengths = np.array(sorted(left))
    served, use = dict.fromkeys(left, 0.0), {}
    for _ in range(rounds):
        share = np.array([served[n] / left[n] for n in lengths.tolist()])
        for combination in priced_combinations(lengths, lengths / capacity * np.exp(-rate * share), capacity):
            step = min(left[n] / k for n, k in combination.items()) / rounds
            for n, k in combination.items():
                served[n] += step * k
            key = tuple(combination.items())
            use[key] = use.get(key, 0.0) + step
    return use


def configured(left: dict[int, int], capacity: int, rounds: int = 12) -> tuple[list[tuple[dict[int, int], int]], dict[int, int]]:
    """Sequences from the configuration program, and the histogram of pieces that no combination of it fits.

    The fractional solution is rounded up as far as the pieces last, fullest
    combinations only, and just those that hold one of the longest pieces, which
    make up 30% of the tokens: short pieces are saved for them. What is left is
    solved again, until rounding yields nothing.
    """
    left, bins = dict(left), []
    while left:
        use = fractional_cover(left, capacity, rounds)
        fullest = max(sum(n * k for n, k in key) for key in use)
        longest = sorted(left, reverse=True)
        tokens = np.cumsum([n * left[n] for n in longest])
        least = longest[int(np.searchsorted(tokens, 0.3 * tokens[-1]))]
        before = len(bins)
        for key, times in sorted(use.items(), key=lambda x: (-max(x[0])[0], -x[1])):
            if max(key)[0] < least and len(bins) > before:
                break
            times = min(math.ceil(times), *(left.get(n, 0) // k for n, k in key))
            if times and sum(n * k for n, k in key) == fullest:
                bins.append((dict(key), times))
                for n, k in key:
                    left[n] -= times * k
        left = {n: c for n, c in left.items() if c}
        if len(bins) == before:
            break
    return bins, left


def plan_packing(counts: dict[int, int], capacity: int = 2048) -> Plan:
    """Lay out all pieces of a length histogram: by the configuration program, then best-fit decreasing for the few it leaves."""
    left = {int(n): int(c) for n, c in counts.items() if c}
    bins = [({capacity: 1}, left.pop(capacity))] if capacity in left else []
    configurations, left = configured(left, capacity)
    bins += configurations + best_fit(left, capacity)
    runs, taken, sequence = [], dict.fromkeys(counts, 0), 0
    for combination, times in bins:
        offset = 0
        for n, k in combination.items():
            runs.append((n, taken[n], sequence, k, offset))
            taken[n] += times * k
            offset += n * k
        sequence += times
    table = np.array(sorted(runs), np.int64).reshape(-1, 5)
    return Plan(*table.T, sequences=sequence)


def best_fit(left: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Best-fit decreasing over a histogram: each sequence takes the longest piece that still fits, equal ones at once."""
    left, out = dict(left), []
    while left:
        room, one = capacity, {}
        for n in sorted(left, reverse=True):
            if k := min(left[n], room // n):
                one[n] = k
                room -= k * n
        times = min(left[n] // k for n, k in one.items())
        out.append((one, times))
        for n, k in one.items():
            left[n] -= times * k
            if not left[n]:
                del left[n]
    return out


def ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0, a frequent length in many tasks at once.

    Pieces are numbered inside hashed groups of their length, and the groups'
    sizes, a small table, give each group its first number.
    """
    split = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(256)).cast("int"))
    sizes = split.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "start")
    return (
        split.withColumn("nth", F.row_number().over(inside) - 1)
        .join(firsts, ["length", "part"])
        .withColumn("rank", F.col("first") + F.col("nth"))
        .drop("part", "first", "nth")
    )


def pack(docs: DataFrame, tokenizer_path: str, sequence_length: int = 2048, end_id: int = 0) -> DataFrame:
    """One row per piece with its ``sequence_id`` and ``offset``; an empty table gives no rows.

    Extra columns of ``docs`` are ignored. A document id that occurs twice is
    packed twice, row by row.
    """
    workspace = Workspace(docs.sparkSession, "packing")
    pieces = workspace.write(token_pieces(docs, tokenizer_path, sequence_length, end_id), "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most sequence_length rows
    plan = plan_packing(histogram, sequence_length)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = plan.place(batch.column("length").to_numpy(), batch.column("rank").to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)], [*batch.schema.names[:-1], "sequence_id", "offset"])

    return (
        ranked(pieces)
        .select("doc_id", "piece", "start", "length", "ids_crc32", "rank")
        .mapInArrow(place, PIECES + ", sequence_id long, offset long")
    )
