"""Find licence texts and notices in documents by diagonal voting.

Every run of a few words that a document shares with a template votes for the
diagonal, the place in the document less the place in the template. A copy of a
template is a heap of votes on one diagonal, or on neighbouring ones where words
were added or left out. A heap counts if the shared runs cover enough of the
template. Short phrases are templates too; for them one run is the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnlens.llm.hashing import ALPHANUMERIC, Words, mix, texts, words
from churnlens.llm.staging import Workspace

#: Words of a run that votes; shorter templates vote as a whole.
RUN = 5
#: Phrases that name a licence, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Public licence notices and grants, and their labels.
TEMPLATES = [
    ("mit", "released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
        " (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so",
    ),
    ("apache", "licensed under the Apache License, Version 2.0"),
    (
        "apache",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at"
        " http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("gpl", "this work is licensed under the GNU General Public License version"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"
        " as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions"
        " are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with"
        " this file, You can obtain one at",
    ),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "licensed under CC BY-NC"),
    ("cc-by-sa", "licensed under CC BY-SA"),
]


def runs(found: Words, size: int) -> np.ndarray:
    """Hash of the ``size`` words from every word on; runs that leave their text are 0."""
    h = found.hashes
    rolled = np.full(len(h), size, np.uint64)
    for k in range(min(size, len(h))):
        rolled[: len(h) - k] = mix(rolled[: len(h) - k] + h[k:])
    counts = np.diff(found.offsets)
    last = np.repeat(found.offsets[1:], counts) - size
    return np.where(np.arange(len(h)) <= last, rolled, 0)


def template_places(templates: list[tuple[str, str, bool]]) -> pd.DataFrame:
    """Every run of every template (label, text, whether it is a plain phrase) with its place."""
    rows = []
    for number, (label, text, phrase) in enumerate(templates):
        found = words(next(texts(pa.array([text]))), ALPHANUMERIC)
        total = len(found.hashes)
        size = min(RUN, total)
        for at, value in enumerate(runs(found, size).view(np.int64)[: total - size + 1]):
            rows.append((int(value), number, at, size, total, label, phrase))
    return pd.DataFrame(rows, columns=["run", "template", "at", "size", "total", "label", "phrase"])


def find_licenses(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES, least: float = 0.8, gap: int = 3
) -> DataFrame:
    """Licences that every document names or quotes.

    ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels``
    of the places where a phrase stands; ``labels`` with those of the templates
    of which at least ``least`` is covered, votes on diagonals up to ``gap``
    apart taken together; ``score``, the largest share of a template covered.
    Words are stretches of letters, digits and characters beyond ASCII. Null
    texts count as empty. Rows that share a ``doc_id`` share what is found.
    """
    places = template_places([*((label, text, True) for text, label in phrases.items()), *((label, text, False) for label, text in templates)])
    sizes, wanted = sorted(set(places["size"])), np.sort(places["run"].unique())

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(1 << 20, bool)
        known[wanted.view(np.uint64) >> np.uint64(44)] = True
        for batch in batches:
            counts, votes = [], []
            for run in texts(batch.column("text")):
                found = words(run, ALPHANUMERIC)
                here = [[] for _ in range(len(run))]
                for size in sizes:
                    rolled = runs(found, size)
                    hits = np.flatnonzero(known[rolled >> np.uint64(44)])
                    hits = hits[np.isin(rolled[hits].view(np.int64), wanted)]
                    owner = np.searchsorted(found.offsets, hits, side="right") - 1
                    for text, place, value in zip(owner.tolist(), (hits - found.offsets[owner]).tolist(), rolled[hits].view(np.int64).tolist()):
                        here[text].append({"place": place, "run": value})
                counts += np.diff(found.offsets).tolist()
                votes += here
            kind = pa.list_(pa.struct([("place", pa.int64()), ("run", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(votes, kind)], ["doc_id", "n_words", "votes"])

    spark = docs.sparkSession
    workspace = Workspace(spark, "licenses")
    schema = "doc_id long, n_words long, votes array<struct<place:long, run:long>>"
    voted = workspace.write(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(vote, schema), "votes")
    single = voted.where(F.size("votes") > 0).select("doc_id", F.explode(F.array_distinct("votes")).alias("vote")).select("doc_id", "vote.*").distinct()
    joined = single.join(F.broadcast(spark.createDataFrame(places)), "run").withColumn("diagonal", F.col("place") - F.col("at"))

    base = joined.where("phrase").groupBy("doc_id").agg(
        F.count("*").alias("n_base"),
        F.min("place").alias("first_word"),
        F.max("place").alias("last_word"),
        F.sort_array(F.collect_set("label")).alias("base"),
    )
    along = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    diagonals = joined.where("not phrase").groupBy("doc_id", "template", "label", "total", "size", "diagonal").agg(F.collect_set("at").alias("places"))
    new = (F.col("diagonal") - F.lag("diagonal").over(along) > gap).cast("int")
    heaps = diagonals.withColumn("new", F.coalesce(new, F.lit(1))).withColumn("heap", F.sum("new").over(along))
    spans = heaps.groupBy("doc_id", "template", "label", "total", "heap").agg(F.flatten(F.collect_list("places")).alias("hit"), F.max("size").alias("size"))
    covered = F.size(F.array_distinct(F.flatten(F.transform("hit", lambda at: F.sequence(at, at + F.col("size") - 1)))))
    spans = spans.withColumn("share", covered / F.col("total"))
    quoted = spans.groupBy("doc_id").agg(
        F.collect_set(F.when(F.col("share") >= least, F.col("label"))).alias("quoted"),
        F.max("share").alias("share"),
    )
    none = F.array().cast("array<string>")
    base_labels, quoted_labels = F.coalesce("base", none), F.coalesce("quoted", none)
    return (
        voted.select("doc_id", "n_words")
        .join(base, "doc_id", "left")
        .join(quoted, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_base", F.lit(0)).alias("n_base"),
            "first_word",
            "last_word",
            F.concat_ws(",", base_labels).alias("base_labels"),
            F.concat_ws(",", F.sort_array(F.array_union(base_labels, quoted_labels))).alias("labels"),
            F.when(F.size(base_labels) > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
        )
    )
