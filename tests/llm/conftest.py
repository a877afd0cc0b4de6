"""Helpers for tests on small hand-made tables."""

from __future__ import annotations

import os

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, found string, id string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, numbered from 0, with further columns named like those that operators add."""

    def make(texts: list[str | None]):
        return spark.createDataFrame([(i, t, "en", "s", None, "kept", "kept", "kept") for i, t in enumerate(texts)], DOCS)

    return make


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
