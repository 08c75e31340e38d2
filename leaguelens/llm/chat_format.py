"""Chat formatting of logged conversations, with cumulative snapshots collapsed.

A chat client that logs the whole history at every turn leaves many conversations that are the
beginning of a longer one. Each turn gets a rolling hash of everything up to it. A conversation
whose last hash is also the hash of an inner turn of a longer conversation is a snapshot of it,
so an anti-join drops it; of equal conversations the smallest `conv_id` stays. What remains is
rendered with role markers.

Everything is built-in DataFrame functions. Turns are ordered by turn number, then role and text;
a null role renders as `unknown`, a null text as an empty message, null turn numbers come first.
Rows without a `conv_id` belong to no conversation and are left out. Repeated rows of a turn count
once. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.llm.tables import stored


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """One row per conversation and turn with `place` (from 1), `n_turns` and the rolling hash
    (`prefix_a`, `prefix_b`: 128 bits) of all turns up to it."""
    rows = turns.filter(F.col("conv_id").isNotNull()).select("conv_id", "turn", "role", "text").distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = rows.withColumn("place", F.row_number().over(order))
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    said = [F.coalesce("role", F.lit("unknown")), F.coalesce("text", F.lit(""))]
    return placed.select(
        "conv_id", "place", F.count("*").over(Window.partitionBy("conv_id")).alias("n_turns"),
        F.bit_xor(F.xxhash64(F.lit(1), "place", *said)).over(so_far).alias("prefix_a"),
        F.bit_xor(F.xxhash64(F.lit(2), *said, "place")).over(so_far).alias("prefix_b"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """`conv_id` and `n_turns` of the conversations that no longer one begins with."""
    prefixes = stored(turn_prefixes(turns), "chat-prefixes")
    key = ["place", "prefix_a", "prefix_b"]
    whole = prefixes.filter("place = n_turns").groupBy(*key).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_equal"))
    inner = prefixes.filter("place < n_turns").select(*key).distinct()
    return whole.join(inner, key, "left_anti").select("conv_id", F.col("place").alias("n_turns"), "n_equal")


def format_chats(turns: DataFrame, start: str = "<|im_start|>", end: str = "<|im_end|>") -> DataFrame:
    """Rendered text of each maximal conversation: `conv_id, n_turns, n_equal, text`.

    `n_equal` is how many logged conversations have exactly these turns.
    """
    kept = maximal_conversations(turns)
    said = F.concat(F.lit(start), F.coalesce("role", F.lit("unknown")), F.lit("\n"), F.coalesce("text", F.lit("")), F.lit(end + "\n"))
    rows = turns.select("conv_id", "turn", "role", "text").distinct().join(kept, "conv_id")
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text", said.alias("said"))))
    return rows.groupBy("conv_id", "n_turns", "n_equal").agg(ordered.alias("turns")).select(
        "conv_id", F.col("n_turns").cast("long").alias("n_turns"), "n_equal",
        F.array_join(F.col("turns.said"), "").alias("text"))
