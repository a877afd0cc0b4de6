"""Size-checked broadcasting of small join sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default row bound below which a side is broadcast to every task.
MAX_BROADCAST_ROWS = 10_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Above the bound the frame
    is returned as is, and Spark plans a shuffled join instead, so an
    unexpectedly large side never floods the executors.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
