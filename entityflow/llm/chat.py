"""Chat logs as training texts, without the snapshots that a longer log of the same chat contains.

A service that logs a chat after every exchange stores it again and again, each time a little
longer. Every conversation gets a rolling hash of its first turn, its first two turns and so on; one
whose full hash is a shorter prefix of another is a snapshot and goes. Only the rest is rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_PREFIX = ["position", "hash_a", "hash_b"]


def _turns(conversations: DataFrame) -> DataFrame:
    """Turns with a defined role and text; rows without ``conv_id`` belong to no conversation."""
    return conversations.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.coalesce(F.col("role"), F.lit("unknown")).alias("role"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )


def prefix_hashes(conversations: DataFrame) -> DataFrame:
    """``conv_id, position, hash_a, hash_b, is_last``: a 128-bit hash of each conversation's first 1, 2, ... turns."""
    hashed = _turns(conversations).select(
        "conv_id", "unnumbered", "turn", "role", F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "text", "role").alias("b")
    )
    in_order = Window.partitionBy("conv_id").orderBy("unnumbered", "turn", "role", "a", "b")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    content = F.struct("unnumbered", "turn", "a", "b")
    fresh = hashed.withColumn("repeated", content.eqNullSafe(F.lag(content).over(in_order))).filter("not repeated")
    placed = fresh.withColumn("position", F.row_number().over(in_order))
    return placed.select(
        "conv_id",
        "position",
        F.bit_xor(F.xxhash64("position", "a")).over(so_far).alias("hash_a"),
        F.bit_xor(F.xxhash64("position", "b")).over(so_far).alias("hash_b"),
        F.lead("position").over(in_order).isNull().alias("is_last"),
    )


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id, n_turns, n_copies`` of conversations that no longer one begins with.

    Of conversations with the same turns, the smallest ``conv_id`` stays and ``n_copies`` counts them all.
    """
    prefixes = prefix_hashes(conversations)
    whole = prefixes.filter("is_last").groupBy(*_PREFIX).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    longer = prefixes.filter("not is_last").select(*_PREFIX).distinct()
    return whole.join(longer, _PREFIX, "left_anti").select("conv_id", F.col("position").alias("n_turns"), "n_copies")


def render_chats(conversations: DataFrame, start: str = "<|im_start|>", end: str = "<|im_end|>") -> DataFrame:
    """``conv_id, n_turns, n_copies, text``: each maximal conversation as one marked-up text.

    A turn is ``start``, its role, a line end, its text, ``end`` and a line end. Turns stand in the
    order of ``turn``, those without a number last; whole rows that repeat count once; several texts
    under one number all stay. A null role is ``unknown``, a null text empty. Markers inside a text
    get a space after their first character, so that a text can't open or close a turn.
    """

    def safe(text: Column) -> Column:
        for marker in (start, end):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
        return text

    kept = maximal_conversations(conversations)
    turns = _turns(conversations).join(kept, "conv_id")
    logged = turns.groupBy("conv_id").agg(
        F.first("n_turns").alias("n_turns"),
        F.first("n_copies").alias("n_copies"),
        F.sort_array(F.collect_list(F.struct("unnumbered", "turn", "role", "text"))).alias("turns"),
    )
    once = F.filter("turns", lambda t, k: (k == 0) | ~t.eqNullSafe(F.get("turns", k - 1)))
    lines = F.transform(once, lambda t: F.concat(F.lit(start), t["role"], F.lit("\n"), safe(t["text"]), F.lit(f"{end}\n")))
    return logged.select("conv_id", "n_turns", "n_copies", F.array_join(lines, "").alias("text"))
