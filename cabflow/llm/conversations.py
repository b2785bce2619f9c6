"""Conversations seen from every participant's side.

For each speaker the dialogue is written once with that speaker as the
assistant and everybody else as a named user.  Only what the speaker says is
marked for training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYSTEM, UNNAMED = "system", "unnamed"
#: Header and end of a turn.
HEADER = {"assistant": "<|assistant|>\n", "system": "<|system|>\n", "user": "<|user:%s|>\n"}
END = "<|end|>\n"


def rotate_perspectives(turns: DataFrame, turns_per_part: int = 64, conversation: str = "conv_id",
                        turn: str = "turn", speaker: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation, speaker and part of up to ``turns_per_part`` turn numbers.

    ``rendered`` is the part's text, ``trained`` the stretches to learn from as
    (start, end) in code points, end exclusive: the speaker's words and the
    end mark behind them.  Parts joined in order give the whole dialogue, so
    a conversation of any length is written in pieces of bounded size.

    The system's turns keep their role and it has no perspective of its own;
    a conversation with nobody else gives no row.  A null speaker is the user
    ``unnamed``, a null text is empty, and turns without a number come first,
    in a part of their own.  Equal numbers are ordered by speaker and text.
    """
    turns = turns.select(
        F.col(conversation).alias("c"), F.col(turn).alias("turn"), F.coalesce(text, F.lit("")).alias("text"),
        F.coalesce(F.col(speaker).cast("string"), F.lit(UNNAMED)).alias("speaker"))
    sides = turns.where(F.col("speaker") != SYSTEM).select(
        F.col("c").alias("of"), F.col("speaker").alias("perspective")).distinct()
    own = F.col("speaker") == F.col("perspective")
    head = (F.when(own, HEADER["assistant"]).when(F.col("speaker") == SYSTEM, HEADER["system"])
            .otherwise(F.format_string(HEADER["user"], "speaker")))
    part = F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(-1))
    parts = (turns.join(sides, F.col("c").eqNullSafe(F.col("of")))
             .groupBy("c", "perspective", part.alias("part"))
             .agg(F.array_sort(F.collect_list(F.struct(
                 "turn", "speaker", "text", head.alias("head"), own.alias("own")))).alias("said")))
    none = F.array().cast("array<struct<start:int,end:int>>")

    def mark(done, t):
        start = done["at"] + F.length(t["head"])
        end = start + F.length(t["text"]) + len(END)
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(t["own"], F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).alias("spans"))

    return parts.select(
        F.col("c").alias(conversation), "perspective", "part",
        F.array_join(F.transform("said", lambda t: F.concat(t["head"], t["text"], F.lit(END))), "").alias("rendered"),
        F.aggregate("said", F.struct(F.lit(0).alias("at"), none.alias("spans")), mark,
                    lambda done: done["spans"]).alias("trained"))
