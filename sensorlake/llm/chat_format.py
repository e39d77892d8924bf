"""Training dialogues from every speaker's side, with built-in functions only.

For each speaker of a conversation the whole dialogue is written once more: that
speaker's turns as the assistant's, the others' as turns of users with their names.
Masks mark the assistant's words, which are what a model learns from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SYSTEM = "system"
START, END = "<|im_start|>", "<|im_end|>"
ASSISTANT, USER = "assistant", "user name="


def _safe(text: Column) -> Column:
    """Text in which no turn mark can be read: ``<|`` becomes ``<||`` (replace that by ``<|`` to undo it)."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("<||"))


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """A row for every conversation and speaker of ``turns`` (conv_id, turn, role, text).

    text: the whole dialogue; each turn is ``<|im_start|>ROLE``, a line break, its words
    and ``<|im_end|>`` with a line break, where ROLE is ``assistant`` for the speaker,
    ``user name=NAME`` for others and ``system`` for instructions, which have no
    speaker.  masks: (start, end) of the assistant's words with their end mark, in
    characters of text.  train: 1 or 0 for each turn.

    Turns are ordered by number, then speaker, then text; those without a number come
    last, and repeated turns are all kept.  A null speaker is named ``unknown``, null
    text is empty.
    """
    role = F.when(F.col("who") == SYSTEM, SYSTEM).otherwise(F.concat(F.lit(USER), "who"))
    said = turns.select("conv_id", "turn", _safe(F.coalesce("role", F.lit("unknown"))).alias("who"), _safe(F.col("text")).alias("said"))
    # ``stop`` is where a turn's words end if nobody is the assistant.
    size = F.length(role) + F.length("said") + len(f"{START}\n{END}\n")
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "who", "said").rowsBetween(Window.unboundedPreceding, 0)
    placed = said.withColumn("stop", F.sum(size).over(order) - 1)
    dialogue = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("stop", "who", role.alias("role"), "said"))).alias("turns"))
    speakers = F.array_distinct(F.filter(F.transform("turns", lambda t: t.who), lambda who: who != SYSTEM))
    rows = dialogue.withColumn("speaker", F.explode(speakers))

    def own(t: Column) -> Column:
        return t.who == F.col("speaker")

    def write(t: Column) -> Column:
        return F.concat(F.lit(START), F.when(own(t), ASSISTANT).otherwise(t.role), F.lit("\n"), t.said, F.lit(f"{END}\n"))

    def mask(t: Column, before: Column) -> Column:
        """The speaker's name gives way to ``assistant`` in this turn and in those of theirs ``before`` it."""
        end = t.stop + (before + 1) * (len(ASSISTANT) - len(USER) - F.length("speaker"))
        return F.struct((end - F.length(t.said) - len(END)).cast("int").alias("start"), end.cast("int").alias("end"))

    return rows.select(
        "conv_id", "speaker",
        F.array_join(F.transform("turns", write), "").alias("text"),
        F.transform(F.filter("turns", own), mask).alias("masks"),
        F.transform("turns", lambda t: own(t).cast("int")).alias("train"))
