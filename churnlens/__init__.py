"""churnlens: subscription lifecycle, revenue and churn analytics on Spark.

Layout:

- ``functions``: column expressions (day arithmetic, half-even rounding, exact money sums, lenient
  typing of text cells).
- ``sources``: readers of the stored tables, uploaded CSV files and ``.xlsx`` workbooks, and the
  typing of uploaded lines.
- ``operators``: DataFrame-in, DataFrame-out steps (lifecycle, filters, overview, risk, timelines,
  features, model, quality) that compose with ``DataFrame.transform``.
- ``plans``: jobs of (spark, tables_dir, **params) wiring the operators to the stored tables, with
  reference SQL beside them.
- ``streaming``: Structured Streaming jobs that keep figures current as rows arrive.
- ``rules``: the business thresholds; ``session``: checkpoint folder and lineage cuts.
"""

__version__ = "0.1.0"
