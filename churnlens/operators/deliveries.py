"""What files that are sent again change, and the states that the contract table went through."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.sources.uploads import HEADER_NAMES, type_contract_lines


def redelivery_changes(lines: DataFrame) -> DataFrame:
    """One row per cell that a later delivery changes, and per line that it adds or drops.

    ``lines`` are raw upload lines. Cells are compared once typed, so another
    spelling of the same value is no change; both spellings are returned as they
    were sent. Every line is compared with the one of the same number in the
    delivery before: it is sent to its own delivery as the new text and to the
    following one as the old text, and the two meet in a single grouping.
    Files sent once take no part in it.
    """
    order = Window.partitionBy("file_name").orderBy("received_at")
    sent = lines.select("file_name", "received_at").distinct()
    sent = sent.withColumns({"first": F.lag("received_at").over(order).isNull(), "following": F.lead("received_at").over(order)})
    again = sent.where(~F.col("first") | F.col("following").isNotNull())

    typed = type_contract_lines(lines.withColumn("line_id", F.struct("line_id", *HEADER_NAMES)))
    cells = F.struct(F.col("line_id.line_id"), *(F.struct(F.col(f"line_id.{raw}").alias("text"), F.col(name).alias("value")).alias(raw) for raw, name in HEADER_NAMES.items()))
    rows = typed.select("file_name", "received_at", "line_no", cells.alias("cells")).join(again, ["file_name", "received_at"])
    meets = F.array(
        F.struct(F.when(~F.col("first"), F.col("received_at")).alias("delivery"), F.col("cells").alias("new"), F.lit(None).cast(rows.schema["cells"].dataType).alias("old")),
        F.struct(F.col("following").alias("delivery"), F.lit(None).cast(rows.schema["cells"].dataType).alias("new"), F.col("cells").alias("old")),
    )
    met = rows.select("file_name", "line_no", F.inline(meets)).where("delivery is not null")
    pairs = met.groupBy("file_name", "delivery", "line_no").agg(F.max_by("new", "new.line_id").alias("new"), F.max_by("old", "old.line_id").alias("old"))

    entry = lambda field, change, old, new: F.struct(F.lit(field).alias("field"), F.lit(change).alias("change"), old.cast("string").alias("old_text"), new.cast("string").alias("new_text"))
    cell = lambda side, raw, part: F.col(f"{side}.{raw}.{part}")
    changed = [F.when(~cell("new", raw, "value").eqNullSafe(cell("old", raw, "value")), entry(raw, "changed", cell("old", raw, "text"), cell("new", raw, "text"))) for raw in HEADER_NAMES]
    whole = lambda change: F.array(entry("line", change, F.lit(None), F.lit(None)))
    found = F.when(F.col("old").isNull(), whole("added")).when(F.col("new").isNull(), whole("removed")).otherwise(F.array_compact(F.array(*changed)))
    return pairs.select("file_name", F.col("delivery").alias("received_at"), "line_no", F.inline(found))


def line_history(typed: DataFrame) -> DataFrame:
    """Every version of every line with the time from which and until which it was valid.

    ``typed`` are typed upload lines. A version is a line number with its values.
    It stays valid while each next delivery of the file holds it again, and one
    that returns later starts anew. Lines are told apart before they are put in order,
    so each ordered group is one version's deliveries, however large the file.
    """
    version = ["file_name", "line_no", *HEADER_NAMES.values()]
    order = Window.partitionBy("file_name").orderBy("received_at")
    sent = typed.select("file_name", "received_at").distinct()
    sent = sent.withColumns({"nth": F.row_number().over(order), "following": F.lead("received_at").over(order)})
    held = typed.select("received_at", *version).distinct().join(sent, ["file_name", "received_at"])
    runs = held.withColumn("run", F.col("nth") - F.row_number().over(Window.partitionBy(*version).orderBy("nth")))
    spans = runs.groupBy(*version, "run").agg(F.min("received_at").alias("valid_from"), F.max_by("following", "nth").alias("valid_to"))
    return spans.select(*version, "valid_from", "valid_to")
