"""Toxicity scores from class-conditional Kneser-Ney models.

Two character models spell words: one as toxic texts do, one as ordinary texts
do. Both discount the counts of their own class and hand the freed probability
to one shared backoff model, whose continuation counts come from every word of
the corpus, labelled or not. A spelling that neither class has seen therefore
scores the same under both, and a rare inflection of a toxic word still counts
through its stem. Log-likelihoods are compared word by word and normalised by the
word's length, and a text counts as its most telling word does: one insult in a
long text is not averaged away. A logistic curve fitted on labelled
texts kept out of the counts turns the difference into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.staging import Workspace

#: Longest context that the classes count, and that the shared model does.
CONTEXT, SHARED = 9, 3
#: Contexts that fewer toxic texts hold are left to the shared model for both classes.
LEAST_TEXTS = 4
DISCOUNT = 0.75
#: A word's log-likelihoods are divided by this power of its length.
LENGTH_POWER = 0.5
START, END = "\x02", "\x03"
WORD = re.compile(r"\w+")
#: Distinct words a task holds before it hands its counts on or forgets scores.
WORDS_HELD = 500_000


@dataclass
class ToxicityModel:
    """Log-likelihood differences of the next character after a context, and the curve to a probability.

    Tables have the columns ``key`` and ``value``; tasks turn them into dictionaries.
    """

    #: Context and next character on end -> difference, where toxic texts hold the context.
    seen: pa.Table
    #: context -> difference of the shares that the classes leave to the shared model.
    left: pa.Table
    slope: float = 1.0
    intercept: float = 0.0

    def scorer(self) -> Scorer:
        return Scorer(*(dict(zip(t["key"].to_pylist(), t["value"].to_pylist())) for t in (self.seen, self.left)))


class Scorer(dict):
    """Evidence of every word met so far: its log-likelihood difference, normalised by its length with the end."""

    def __init__(self, seen: dict[str, float], left: dict[str, float]):
        super().__init__()
        self.seen, self.left = seen, left

    def __missing__(self, word: str) -> float:
        total, context = 0.0, START
        for nxt in word + END:
            value = self.seen.get(context + nxt)
            total += self.left.get(context, 0.0) if value is None else value
            context = (context + nxt)[-CONTEXT:]
        self[word] = found = total / (len(word) + 1) ** LENGTH_POWER
        return found

    def evidence(self, text: str | None) -> float:
        """Largest evidence of any word of the whole text; 0 for a text without words."""
        if len(self) > WORDS_HELD:
            self.clear()
        return max(map(self.__getitem__, set(WORD.findall(text.lower())) if text else ()), default=0.0)


def labelled_sample(labels: DataFrame, usable: Column, rows_per_class: int) -> DataFrame:
    """``doc_id``, ``toxic`` and ``fold`` of at most ``rows_per_class`` labelled rows of either class, picked by hash.

    Fold 0, a fifth of the rows, is for the curve; the others are for the counts.
    """
    known = labels.where(usable & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    shuffled = known.withColumn("fold", F.pmod(F.xxhash64("doc_id"), F.lit(5)).cast("int")).orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")
    return shuffled.where("toxic = 1").limit(rows_per_class).unionAll(shuffled.where("toxic = 0").limit(rows_per_class))


def word_counts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Every distinct word of the corpus with the numbers of toxic and of ordinary sample texts that hold it."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        every: set[str] = set()
        by_class: tuple[Counter, Counter] = (Counter(), Counter())

        def rows() -> pd.DataFrame:
            out = pd.DataFrame({"word": list(every)}, dtype=object)
            out["toxic"] = [by_class[1][w] for w in every]
            out["ordinary"] = [by_class[0][w] for w in every]
            return out

        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"]):
                words = set(WORD.findall(text.lower())) if text else ()
                every.update(words)
                if label == label and label is not None:
                    by_class[int(label)].update(words)
                if len(every) > WORDS_HELD:
                    yield rows()
                    every.clear(), by_class[0].clear(), by_class[1].clear()
        yield rows()

    marked = docs.select("doc_id", "text").join(F.broadcast(sample.where("fold > 0").select("doc_id", "toxic")), "doc_id", "left")
    counted = marked.select("text", "toxic").mapInPandas(count, "word string, toxic long, ordinary long")
    return counted.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def next_characters(words: DataFrame, longest: int) -> DataFrame:
    """Numbers of texts behind each character after each context of up to ``longest`` characters, by class."""
    spelt = F.concat(F.lit(START), "word", F.lit(END))
    at = words.select(spelt.alias("w"), "toxic", "ordinary", F.explode(F.sequence(F.lit(1), F.length("word") + 1)).alias("i"))
    begin = F.greatest(F.col("i") - longest, F.lit(0))
    return (
        at.select(F.substring("w", begin + 1, F.col("i") - begin).alias("context"), F.substring("w", F.col("i") + 1, F.lit(1)).alias("next"), "toxic", "ordinary")
        .groupBy("context", "next")
        .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    )


def class_counts(words: DataFrame) -> DataFrame:
    """``next_characters`` of the labelled words, for contexts that at least ``LEAST_TEXTS`` toxic texts hold."""
    grams = next_characters(words.where("toxic + ordinary > 0"), CONTEXT)
    known = grams.groupBy("context").agg(F.sum("toxic").alias("texts")).where(F.col("texts") >= LEAST_TEXTS)
    return grams.join(known.select("context"), "context", "left_semi")


def shared_backoff(words: DataFrame, wanted: DataFrame, workspace: Workspace) -> DataFrame:
    """``below``: the shared model's probability of each ``next`` after each context ``last`` in ``wanted``.

    Continuation counts come from every word of the corpus: the number of
    different characters found before a context and its next character. Each
    length of context is interpolated with the next shorter one.
    """
    grams = workspace.write(next_characters(words, SHARED + 1).select("context", "next"), "grams")
    level, levels = grams.where(F.length("context") == SHARED + 1), []
    for length in range(SHARED, -1, -1):
        last = F.expr(f"right(context, {length})").alias("context")
        levels.append(level.groupBy(last, "next").agg(F.count(F.lit(1)).alias("n")))
        level = level.select(last, "next").distinct().unionAll(grams.where(F.length("context") == length))
    counts = workspace.write(reduce(DataFrame.unionAll, levels), "continuations")
    totals = counts.groupBy("context").agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
    unseen = 1 / (counts.where("context = ''").count() + 1)

    asked = wanted.select("last", "next", F.explode(F.sequence(F.lit(0), F.length("last"))).alias("length"))
    asked = asked.withColumn("context", F.expr("right(last, length)"))
    found = asked.join(totals, "context").join(counts, ["context", "next"], "left")
    steps = F.array_sort(F.collect_list(F.struct("length", F.coalesce("n", F.lit(0)).alias("n"), "total", "kinds")))
    higher = lambda p, s: (F.greatest(s["n"] - DISCOUNT, F.lit(0.0)) + DISCOUNT * s["kinds"] * p) / s["total"]
    return found.groupBy("last", "next").agg(F.aggregate(steps, F.lit(unseen), higher).alias("below"))


def compare_classes(words: DataFrame, counts: DataFrame, workspace: Workspace) -> ToxicityModel:
    """Interpolated Kneser-Ney estimates of both classes over one shared backoff, as differences of logarithms.

    ``counts`` has ``context``, ``next``, ``toxic`` and ``ordinary``. Spark computes
    everything; what comes to the driver is one number for each context and
    character of a bounded sample of texts.
    """
    last = F.expr(f"right(substring(context, 2), {SHARED})").alias("last")
    below = shared_backoff(words, counts.select(last, "next").distinct(), workspace)
    same = Window.partitionBy("context")
    free = {}
    for name in ("toxic", "ordinary"):
        total, kinds = F.sum(name).over(same), F.sum((F.col(name) > 0).cast("int")).over(same)
        free[f"{name}_total"], free[f"{name}_free"] = total, F.when(total > 0, DISCOUNT * kinds / total).otherwise(1.0)
    known = workspace.write(counts.withColumns(free).withColumn("last", last).join(below, ["last", "next"], "left"), "estimates")
    share = lambda name: F.greatest(F.col(name) - DISCOUNT, F.lit(0.0)) / F.greatest(f"{name}_total", F.lit(1)) + F.col(f"{name}_free") * F.col("below")
    seen = known.select(F.concat("context", "next").alias("key"), F.log(share("toxic") / share("ordinary")).cast("float").alias("value"))
    left = known.select(F.col("context").alias("key"), F.log(F.col("toxic_free") / F.col("ordinary_free")).cast("float").alias("value")).distinct()
    return ToxicityModel(seen.toArrow(), left.toArrow())


def logistic_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a lightly regularised logistic regression on one feature, by Newton's method."""
    mean, scale = (x.mean(), x.std() or 1.0) if len(x) else (0.0, 1.0)
    z = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        gradient = z.T @ (p - y) + 1e-2 * w
        hessian = (z * (p * (1 - p))[:, None]).T @ z + 1e-2 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        w -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0] / scale), float(w[1] - w[0] * mean / scale)


def fit(docs: DataFrame, labels: DataFrame, usable: Column | None = None, rows_per_class: int = 20_000) -> ToxicityModel:
    """Fit both models and the curve.

    ``usable`` says which rows of ``labels`` may be learned from. The class
    counts use at most ``rows_per_class`` labelled texts of either class; the
    shared backoff covers the whole corpus. Without labels every text gets the
    same score, one half.
    """
    workspace = Workspace(docs.sparkSession, "toxicity")
    sample = workspace.write(labelled_sample(labels, F.lit(True) if usable is None else usable, rows_per_class), "sample")
    words = workspace.write(word_counts(docs, sample), "words")
    counts = workspace.write(class_counts(words), "counts")
    model = compare_classes(words, counts, workspace)
    kept = docs.select("doc_id", "text").join(F.broadcast(sample.where("fold = 0").select("doc_id", "toxic")), "doc_id")
    points = np.array([tuple(r) for r in kept.select(score(model), "toxic").collect()])
    if len(points):
        raw = np.clip(points[:, 0], 1e-12, 1 - 1e-12)
        model.slope, model.intercept = logistic_curve(np.log(raw / (1 - raw)), points[:, 1])
    workspace.remove("sample", "words", "counts", "grams", "continuations", "estimates")
    return model


def score(model: ToxicityModel, text: str = "text") -> Column:
    """Toxicity from 0 to 1 of the whole text in a column; null and empty texts get that of a text without evidence."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def evidence(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = shared.value.scorer()
        for texts in batches:
            yield pd.Series([scorer.evidence(t) for t in texts], dtype=float)

    return 1 / (1 + F.exp(-(evidence(text) * model.slope + model.intercept)))
