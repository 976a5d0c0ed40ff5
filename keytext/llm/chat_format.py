"""Format conversations as training windows of a limited number of tokens.

A running sum of each conversation's turn sizes cuts it, between turns, into spans. Each
window holds one span; windows after the first open with the conversation's system turn
and with as much of the turns just before them as the history budget allows. Assistant
texts are learned once, in the window of their own span: the loss mask leaves repeated
turns out.

Turns are written ``<|turn ROLE|>TEXT<|end|>``. Control strings inside roles and texts
are broken up by a backslash, and backslashes doubled, so texts read back unchanged.

Sizes are estimates, a token for every ``token_bytes`` bytes. A window holds up to half a
budget of new turns and the turn that crosses that line; history only takes what room is
left. So a window outgrows the budget only where the system turn and its own last turn
together take more than half of it, or where text has shorter tokens than estimated;
turns are never cut. Null roles and texts are empty. Turns come in the
order of their number; equal numbers are ordered by role and text, and all are kept.
Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_OPEN, _CLOSE, _END = "<|turn ", "|>", "<|end|>"
# A bracket or bar that starts a control string, of this template or of common others.
_CONTROL = r"([<|\[])(?=[|>]|/?s>|/?INST\])"


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _spans(turns: DataFrame, budget: int, token_bytes: float) -> DataFrame:
    """Numbers turns and windows, with the running size before each turn and before the next
    window, and the room that the next window has for history."""
    conversation = Window.partitionBy("conv_id")
    in_order = conversation.orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    later = conversation.orderBy(F.desc("window")).rangeBetween(Window.unboundedPreceding, -1)
    up_to_next = conversation.orderBy("window").rangeBetween(Window.unboundedPreceding, 1)
    size = F.ceil(F.octet_length("text") / token_bytes) + 4
    opening = F.when((F.col("place") == 1) & (F.col("role") == "system"), size).otherwise(0)
    return (
        turns.withColumn("place", F.row_number().over(conversation.orderBy("turn", "role", "text")))
        .withColumn("before", F.sum(size).over(in_order) - size)
        .withColumn("window", F.dense_rank().over(conversation.orderBy(F.floor(F.col("before") / (budget // 2)))))
        .withColumn("next_before", F.min("before").over(later))
        .withColumn("next_size", F.max(F.col("before") + size).over(up_to_next) - F.col("next_before"))
        .withColumn("room", budget - F.col("next_size") - F.max(opening).over(conversation))
        .withColumn("windows", F.max("window").over(conversation))
    )


def formatted_windows(conversations: DataFrame, budget: int = 2048, history: int = 512, token_bytes: float = 2.5) -> DataFrame:
    """One row per window: ``conv_id, window, text, repeated, loss``.

    ``repeated`` counts the turns at the front that an earlier window already held.
    ``loss`` lists the stretches of ``text`` to learn, as start (from 1) and length in
    characters.
    """
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    opens = (F.col("place") == 1) & (F.col("role") == "system")
    repeats = F.when(opens & (F.col("windows") > 1), F.sequence(F.lit(2), F.col("windows"))).when(
        ~opens & (F.col("next_before") - F.col("before") <= F.least(F.lit(history), "room")), F.array(F.col("window") + 1)
    )
    held = F.explode(F.concat(F.array("window"), F.coalesce(repeats, F.array().cast("array<int>"))))
    copies = _spans(turns, budget, token_bytes).select("conv_id", "place", "role", "text", F.col("window").alias("home"), held.alias("window"))
    part = F.struct(
        "place",
        F.concat(F.lit(_OPEN), escaped(F.col("role")), F.lit(_CLOSE)).alias("head"),
        escaped(F.col("text")).alias("body"),
        ((F.col("role") == "assistant") & (F.col("home") == F.col("window"))).alias("learned"),
        (F.col("home") < F.col("window")).alias("repeated"),
    )
    nothing = F.struct(
        F.lit(1).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss")
    )

    def add_turn(done: Column, turn: Column) -> Column:
        start, length = done["at"] + F.length(turn["head"]), F.length(turn["body"])
        stretch = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct(
            (start + length + len(_END)).alias("at"),
            F.when(turn["learned"], F.concat(done["loss"], stretch)).otherwise(done["loss"]).alias("loss"),
        )

    return (
        copies.groupBy("conv_id", "window")
        .agg(F.sort_array(F.collect_list(part)).alias("turns"))
        .select(
            "conv_id",
            "window",
            F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(_END))), "").alias("text"),
            F.size(F.filter("turns", lambda t: t["repeated"])).alias("repeated"),
            F.aggregate("turns", nothing, add_turn)["loss"].alias("loss"),
        )
    )


def turns_of(text: Column, repeated: Column) -> Column:
    """The turns a window holds first, read back from its text as ``role`` and ``text``."""

    def turn(written: Column) -> Column:
        role = F.substring_index(written, _CLOSE, 1)
        first = F.length(role) + len(_CLOSE) + 1
        body = F.substr(written, first, F.length(written) - first - len(_END) + 1)
        return F.struct(unescaped(role).alias("role"), unescaped(body).alias("text"))

    written = F.split(text, r"<\|turn ")
    return F.transform(F.slice(written, repeated + 2, F.size(written)), turn)


def format_digest(windows: DataFrame) -> DataFrame:
    """Per conversation, read back from its windows: turns, learned text and total length."""
    learned = F.transform("loss", lambda s: unescaped(F.substr(F.col("text"), s["start"], s["length"])))
    read = windows.select(
        "conv_id",
        F.length("text").alias("chars"),
        F.struct(
            "window",
            F.transform(turns_of(F.col("text"), F.col("repeated")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))).alias("turns"),
            F.array_join(learned, "").alias("learned"),
        ).alias("read"),
    )
    whole = read.groupBy("conv_id").agg(F.sort_array(F.collect_list("read")).alias("read"), F.sum("chars").alias("formatted_chars"))
    turns, text = F.flatten("read.turns"), F.array_join("read.learned", "")
    return whole.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length(text).cast("long").alias("loss_chars"),
        F.sha2(text, 256).alias("loss_sha256"),
        "formatted_chars",
    )
