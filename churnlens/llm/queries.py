"""Ready-made jobs over the standard tables, with production parameters.

Each takes the session and the folder that holds ``documents.parquet`` and the
other tables, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import decontaminate, jaccard, licenses, packing, pages, repeats, search, toxicity, vectors


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, one row per piece."""
    return packing.pack(table(spark, tables_dir, "documents"), tokenizer("word_bpe_49k.json"), 2048)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled rows outside a hashed fifth that stays for measuring."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(docs, table(spark, tables_dir, "labels"), ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 90% similar."""
    return jaccard.near_duplicates(table(spark, tables_dir, "documents"), size=3, percent=90)


def repeated_text_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once, first copies included."""
    return repeats.removal_report(table(spark, tables_dir, "documents"), length=200, keep_first=False)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, up to 6% of its length edited."""
    return decontaminate.find_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return vectors.near_duplicate_vectors(table(spark, tables_dir, "embeddings"), least=0.95)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases, notices and grants in every document."""
    return licenses.find_licenses(table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return pages.main_text(table(spark, tables_dir, "pages"))


def item_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best."""
    return search.ranked_search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), k=20)
