"""The stages of the corpus pipeline on rows with missing and repeated ids."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"
LARGE = (1 << 60) + 1


@pytest.fixture(scope="module")
def passages():
    """Made-up texts without a word in common."""
    rng = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyz"
    return [" ".join("".join(rng.choices(letters, k=7)) for _ in range(60)) for _ in range(6)]


@pytest.fixture(scope="module")
def tables(spark, passages, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, passages[5])], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def texts(rows):
    return sorted(((r["doc_id"], r["text"]) for r in rows.collect()), key=str)


def test_near_duplicates_keep_rows_without_id_and_one_of_repeated_rows(spark, passages, tables):
    a, b, c, d, *_ = passages
    unnamed = [(None, a, "x"), (None, d, "x"), (None, None, "x")]
    once = [(1, a, "x"), (2, b, "x"), (3, b + " end", "x")]
    got = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(unnamed + once, SCHEMA), tables)
    assert got.columns == ["doc_id", "text", "lang"]
    assert texts(got) == sorted([(None, a), (None, d), (None, None), (1, a), (2, b)], key=str)
    repeated = [(1, a, "y"), (1, a, "z"), (3, c, "x"), (4, None, "x"), (4, None, "x")]
    got = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(unnamed + once + repeated, SCHEMA), tables)
    assert texts(got) == sorted([(None, a), (None, d), (None, None), (1, a), (2, b), (3, c), (4, None)], key=str)


def test_later_stages_tell_texts_apart_without_ids(spark, passages, tables, tokenizer_dir):
    a, b, c, d, e, item = passages
    rows = [(None, a, "x"), (None, f"{b} {item}", "x"), (LARGE, c, "x"), (LARGE, f"{d} {item}", "x"), (7, e, "x")]
    clean = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(rows, SCHEMA), tables)
    assert texts(clean) == sorted([(None, a), (LARGE, c), (7, e)], key=str)
    shared = [(None, f"{a} {b}", "x"), (None, f"{c} {b}", "x"), (LARGE, d, "x"), (LARGE, e, "x")]
    cut = texts(corpus_pipeline.cut_repeated_passages(spark, spark.createDataFrame(shared, SCHEMA), tables))
    assert sum(b in text for _, text in cut) == 1 and {(LARGE, d), (LARGE, e)} < set(cut)
    packed = corpus_pipeline.pack_sequences(spark, clean, tables).collect()
    assert {r["doc_id"] for r in packed} == {None, LARGE, 7}


def test_stages_keep_a_column_named_like_their_own(spark, passages, tables):
    a, b, *_ = passages
    rows = spark.createDataFrame([(1, a, "k1"), (1, b, "k2"), (2, a, "k3")], "doc_id long, text string, given_id string")
    for stage in (corpus_pipeline.keep_one_of_near_duplicates, corpus_pipeline.cut_repeated_passages, corpus_pipeline.drop_benchmark_leaks):
        got = stage(spark, rows, tables)
        assert got.columns == rows.columns
        assert {(1, "k1"), (1, "k2")} <= {(r["doc_id"], r["given_id"]) for r in got.collect()}
