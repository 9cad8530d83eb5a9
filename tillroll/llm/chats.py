"""Collapse logged chat snapshots and render the rest as training text.

A chat service often logs the whole conversation again after every turn. Such a
snapshot is a prefix of a later one. A rolling hash over the turns names every
prefix of every conversation. A conversation whose full hash is also a shorter
prefix of another one is dropped, and of equal conversations one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def collapse_snapshots(turns: DataFrame) -> DataFrame:
    """The turns of the conversations that no other conversation continues.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by turn, then
    role and text; a repeated row counts once, and rows without a conv_id belong
    to no conversation and are left out. A null role or text is a value of its
    own. Of equal conversations the one with the smallest conv_id stays.
    Returns conv_id, position (from 1), role and text.
    """
    rows = turns.where("conv_id is not null").select("conv_id", "turn", "role", "text").distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    said = [F.col("position"), F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    rolling = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefixes = (
        rows.withColumn("position", F.row_number().over(order))
        .withColumn("last", F.lead("conv_id").over(order).isNull())
        .withColumn("one", F.bit_xor(F.xxhash64(F.lit(1), *said)).over(rolling))
        .withColumn("two", F.bit_xor(F.xxhash64(F.lit(2), *said)).over(rolling))
    )
    key = ["position", "one", "two"]
    continued = prefixes.where(~F.col("last")).select(*key).distinct()
    whole = prefixes.where("last").groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    kept = whole.join(continued, key, "left_anti").select("conv_id")
    return prefixes.select("conv_id", "position", "role", "text").join(kept, "conv_id", "left_semi")


def render_chats(turns: DataFrame) -> DataFrame:
    """One training text per maximal conversation: conv_id, n_turns, text.

    Each turn becomes ``<|role|>``, a line break, its text and a line break. A
    missing role is written as ``unknown`` and a missing text as nothing.
    """
    line = F.concat(
        F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"), F.coalesce("text", F.lit("")), F.lit("\n")
    )
    return (
        collapse_snapshots(turns)
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("position", line.alias("line")))).alias("lines"))
        .select("conv_id", F.size("lines").alias("n_turns"), F.array_join("lines.line", "").alias("text"))
    )
