"""Chat training examples from every participant's point of view.

A dialogue is rendered once for each participant: that speaker becomes the assistant, all others
become named users, and only the assistant's turns are marked for the loss.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docshift.llm.tables import materialize

#: Speakers that set the scene and take no part in the dialogue.
NARRATORS = ("system",)
_FRAME_CHARS = 16 << 20  # of rendered text handed on at once


def render(turns: list[tuple[str, str]], perspective: str) -> tuple[str, list[int], list[int]]:
    """The dialogue's text, and starts and ends (in characters) of what ``perspective`` says."""
    parts, starts, ends, length = [], [], [], 0
    for speaker, text in turns:
        own = speaker == perspective
        role = "assistant" if own else speaker if speaker in NARRATORS else f"user name={speaker}"
        head, body = f"<|im_start|>{role}\n", f"{text}<|im_end|>\n"
        if own:
            starts.append(length + len(head))
            ends.append(length + len(head) + len(body) - 1)
        parts += head, body
        length += len(head) + len(body)
    return "".join(parts), starts, ends


def _number_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with their rank in the conversation, from 0.

    Turns are sorted across all tasks, so a long conversation is spread over several; each of its
    stretches then starts where the ones before it end.
    """
    by = ["conv_id", "turn", "role"]
    ordered = materialize(turns.sparkSession, turns.repartitionByRange(*by, F.substring("text", 1, 40)).sortWithinPartitions(*by, "text")
                          .withColumn("at", F.monotonically_increasing_id()), "dialogues")
    stretch = F.shiftright("at", 33).alias("stretch")  # the number of the task
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    begins = (ordered.groupBy("conv_id", stretch).agg(F.min("at").alias("begin"), F.count("*").alias("n"))
              .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))))
    return (ordered.withColumn("stretch", stretch).join(begins, ["conv_id", "stretch"])
            .select(*turns.columns, (F.col("at") - F.col("begin") + F.col("before")).alias("rank")))


def rotate_perspectives(turns: DataFrame, part_turns: int = 64) -> DataFrame:
    """One row for each part of a conversation and each participant of the conversation.

    ``turns`` has conv_id, turn, role and text.  Conversations of over ``part_turns`` turns are cut into
    parts of that many, so no task gathers more.  Every participant gets all parts, also those in which
    they are silent.  Later parts begin with the narrators' turns of the part in which these first speak;
    n_turns doesn't count them again, so its sum over a participant's parts is the length of the dialogue.

    Rows that are repeated count once; turns of the same number are ordered by role and text.  A null
    text is empty and a null role is ``unknown``.  A turn without conversation or number can't be
    placed, so it is a dialogue of its own, without a part number.
    """
    loose = F.col("conv_id").isNull() | F.col("turn").isNull()
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).distinct()
    ranked = materialize(turns.sparkSession, _number_turns(rows.where(~loose)).withColumn("part", F.floor(F.col("rank") / part_turns)),
                         "dialogues")
    dialogues = (ranked.groupBy("conv_id", "part")
                 .agg(F.sort_array(F.collect_list(F.struct("rank", "role", "text"))).alias("turns")))

    # what the parts of a long conversation have to know of each other
    long = ranked.groupBy("conv_id").agg(F.max("part").alias("last")).where("last > 0").select("conv_id")
    narrated = F.col("role").isin(*NARRATORS)
    people = (ranked.where(~narrated).join(long, "conv_id").select("conv_id", "role").distinct()
              .groupBy("conv_id").agg(F.collect_list("role").alias("people")))
    narrators = ranked.where(narrated).join(long, "conv_id")
    scene = (narrators.join(narrators.groupBy("conv_id").agg(F.min("part").alias("part")), ["conv_id", "part"])
             .groupBy("conv_id").agg(F.min("part").alias("scene_part"),
                                     F.sort_array(F.collect_list(F.struct("rank", "role", "text"))).alias("scene")))
    dialogues = (dialogues.join(people, "conv_id", "left").join(scene, "conv_id", "left")
                 .select("conv_id", "part", "turns", "people", F.when(F.col("part") > F.col("scene_part"), F.col("scene")).alias("scene")))
    alone = rows.where(loose).select("conv_id", F.lit(None).cast("long").alias("part"),
                                     F.array(F.struct(F.lit(0).cast("long").alias("rank"), "role", "text")).alias("turns"),
                                     F.lit(None).cast("array<string>").alias("people"),
                                     F.lit(None).cast(dialogues.schema["scene"].dataType).alias("scene"))

    def rotate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def framed(rows: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame(rows, columns=["conv_id", "part", "perspective", "n_turns", "text", "loss_starts", "loss_ends"]) \
                .astype({"conv_id": "Int64", "part": "Int64"})

        for frame in frames:
            out, size = [], 0
            for conv_id, part, found, people, scene in frame.itertuples(index=False):
                said = [(t["role"], t["text"]) for t in found]
                before = [(t["role"], t["text"]) for t in scene] if scene is not None else []
                speakers = people if people is not None else {role for role, _ in said} - set(NARRATORS)
                for speaker in sorted(speakers):
                    out.append((conv_id, part, speaker, len(said), *render(before + said, speaker)))
                    size += len(out[-1][4])
                    if size >= _FRAME_CHARS:
                        yield framed(out)
                        out, size = [], 0
            yield framed(out)

    return dialogues.unionByName(alone).mapInPandas(
        rotate, "conv_id long, part long, perspective string, n_turns int, text string, "
                "loss_starts array<int>, loss_ends array<int>")
