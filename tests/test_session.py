"""Checkpoint folder handling."""

from __future__ import annotations

import os

from churnlens.session import checkpoint_dir, cut_lineage, scratch_path


def test_checkpoint_folder_comes_from_the_session(spark):
    folder = checkpoint_dir(spark)
    assert folder and folder == spark.sparkContext.getCheckpointDir()
    first, second = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert first != second and first.startswith(os.path.join(folder, "churnlens"))


def test_cut_lineage_keeps_rows(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice")
    cut = cut_lineage(df.where("id % 3 = 0"))
    assert cut.count() == 34 and cut.agg({"twice": "sum"}).first()[0] == sum(2 * i for i in range(0, 100, 3))
