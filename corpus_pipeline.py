"""Turn a table of raw documents into packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents left
by the step before and the folder of the other tables, and returns the
documents that stay, with the same columns; the last returns the packed
pieces. Ids may be missing or stand on several rows: texts are then told apart by
``with_text_ids``. ``run`` applies all of them to the ``documents`` table, every result
written as Parquet to shared storage and read again by the next step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import decontaminate, jaccard, packing, repeats, toxicity
from churnlens.llm.queries import table, tokenizer
from churnlens.llm.staging import Workspace


def ids_repeat(docs: DataFrame) -> bool:
    """Whether any ``doc_id`` stands on several rows; missing ones don't count."""
    return not docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty()


def given_id(columns: list[str]) -> str:
    """A column name for original ids that none of ``columns`` has."""
    name, taken = "given_id", {c.lower() for c in columns}
    while name in taken:
        name += "_"
    return name


def with_text_ids(docs: DataFrame, repeat: bool) -> DataFrame:
    """``docs`` with a ``doc_id`` on every row that no different text shares; the column ``given_id`` names has the original.

    Missing ids become a hash of the text. If ids ``repeat``, all become a hash
    of id and text, so only rows equal in both share one.
    """
    own = F.xxhash64("doc_id", "text") if repeat else F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    return docs.withColumn(given_id(docs.columns), F.col("doc_id")).withColumn("doc_id", own)


def with_given_ids(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of ``with_text_ids`` with their original ``doc_id``."""
    return docs.withColumn("doc_id", F.col(given_id(columns))).select(columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject; without labels it rejects none. Every row is judged by its own text."""
    return docs.where(toxicity.score(toxicity.fit(docs, table(spark, sf_dir, "labels"))) <= 0.5)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group (five-word shingles, 80% similar).

    All rows without ``doc_id`` stay. Of rows with the same ``doc_id`` and text
    one stays; different texts under one ``doc_id`` are different documents.
    """
    repeat = ids_repeat(docs)
    named = with_text_ids(docs.where("doc_id is not null"), repeat)
    groups = jaccard.near_duplicates(named, size=5, percent=80).select("doc_id", "component_id")
    if repeat:
        originals = named.select("doc_id", F.col(given_id(docs.columns)).alias("given_id"))
        groups = groups.join(originals.distinct(), "doc_id")
        first = groups.groupBy("component_id").agg(F.min(F.struct("given_id", "doc_id")).alias("first")).select("first.doc_id")
        named = named.dropDuplicates(["doc_id"])
    else:
        first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return with_given_ids(named.join(first, "doc_id", "left_semi"), docs.columns).unionByName(docs.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with later copies of 200-byte strings cut out of their texts."""
    texts = with_text_ids(docs, ids_repeat(docs))
    return with_given_ids(repeats.without_repeats(texts, length=200, keep_first=True), docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    texts = with_text_ids(docs, ids_repeat(docs))
    return with_given_ids(decontaminate.without_items(texts, table(spark, sf_dir, "benchmark")), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 2,048 tokens."""
    return packing.pack(docs, tokenizer("word_bpe_49k.json"), 2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``sf_dir``."""
    workspace = Workspace(spark, "corpus_pipeline")
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.write(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
