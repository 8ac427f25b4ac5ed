"""Repair conversations whose turns are missing, empty, repeated, cut off or given to the wrong speaker.

Each turn is marked with its fault in Spark and becomes one small code. Two passes over the codes find
the cheapest edits (``turn_edits.py``): one from the last part of a conversation to the first, for the
costs still to come, and one forward that settles the edits. Both hold one part at a time, so a
conversation of any length passes through.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.tables import stored
from cadence.llm.turn_edits import KINDS, START, cheapest_edits, vectors_between

BLANKS = " \t\n\x0b\x0c\r"
#: The most turns handled at once, as a power of two; longer conversations pass through in such parts.
PART_BITS = 12
ROLES = {"": None, "s": "system", "u": "user", "a": "assistant"}
EDITS = "array<struct<edit: string, role: string, place: long>>"


def marked_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its code and its place; places rise in the order of each conversation.

    Turns are dealt out by ranges, so a long conversation is spread over tasks.
    """
    filled = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    text, initial = F.rtrim("text", F.lit(BLANKS)), F.left("role", F.lit(1))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    fault = F.when(text == "", 2).when(F.col("copy") > 1, 3).when(~F.right(text, F.lit(1)).isin(".", "!", "?"), 1).otherwise(0)
    kind = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    order = ["conv_id", "turn", "role", "text", "copy"]
    rows = filled.withColumn("copy", copy).withColumn("code", 4 * fault + kind)
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(rows.withColumn("place", F.monotonically_increasing_id()), "turns-marked")


def _costs_ahead(batches):
    """For each part, from the last of its conversation to the first, what is still to pay behind it."""
    held = ahead = None
    for batch in batches:
        found, last = [], []
        for conversation, codes in zip(batch.column("conv_id").to_pylist(), batch.column("codes").to_pylist()):
            last.append(held is None or held != (conversation,))
            if last[-1]:
                held, ahead = (conversation,), 0
            found.append(ahead)
            ahead = vectors_between(bytes(codes), ahead)[0]
        yield batch.append_column("ahead", pa.array(found, pa.int32())).append_column("last", pa.array(last, pa.bool_()))


def _edited(batches):
    """The edits of each part, from the first of its conversation on, with their cost and the misplaced neighbours."""
    proper = np.array([[a + b in ("su", "ua", "au") for b in KINDS] for a in KINDS])
    held = state = kind = None
    for batch in batches:
        edits, costs, illegal = [], [], []
        columns = (batch.column(c).to_pylist() for c in ("conv_id", "first_place", "codes", "ahead", "last"))
        for conversation, first, codes, ahead, last in zip(*columns):
            if held != (conversation,):
                held, state, kind = (conversation,), START, []
            found, cost, state = cheapest_edits(bytes(codes), ahead, state, last)
            edits.append([{"edit": e, "role": ROLES[k], "place": first + at if at >= 0 else None} for e, k, at in found])
            costs.append(cost)
            kinds = np.array(kind + [c % 4 for c in codes])
            illegal.append(int((~proper[kinds[:-1], kinds[1:]]).sum()))
            kind = [kinds[-1]]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("conv_id"),
                batch.column("part"),
                pa.array(edits, pa.list_(pa.struct([("edit", pa.string()), ("role", pa.string()), ("place", pa.int64())]))),
                pa.array(costs, pa.int64()),
                pa.array(illegal, pa.int64()),
            ],
            ["conv_id", "part", "edits", "cost", "illegal"],
        )


def conversation_edits(marked: DataFrame, part_bits: int = PART_BITS) -> DataFrame:
    """(conv_id, part, edits, cost, illegal) of each part of each conversation of ``marked_turns``."""
    part = F.shiftright("place", part_bits).alias("part")
    coded = F.sort_array(F.collect_list(F.struct("place", "code")))
    parts = marked.groupBy("conv_id", part).agg(coded.alias("turns"))
    parts = parts.select("conv_id", "part", F.col("turns")[0]["place"].alias("first_place"), F.col("turns.code").alias("codes"))
    kind = marked.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, part long, first_place long, codes array<int>"
    ahead = parts.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("part")).mapInArrow(_costs_ahead, f"{schema}, ahead int, last boolean")
    edited = ahead.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return stored(edited.mapInArrow(_edited, f"conv_id {kind}, part long, edits {EDITS}, cost long, illegal long"), "conversation-edits")


def repaired_turns(marked: DataFrame, edits: DataFrame) -> DataFrame:
    """(conv_id, part, step, edit, role, text): the turns that stay or are inserted, ordered by part and step."""
    steps = edits.select("conv_id", "part", F.posexplode("edits").alias("step", "own")).where("own.edit != 'D'")
    rows = marked.select("place", F.col("role").alias("old_role"), "text")
    joined = steps.join(rows, F.col("own.place") == F.col("place"), "left")
    return joined.select("conv_id", "part", "step", "own.edit", F.coalesce("own.role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def _digests(batches):
    """SHA-256 of each conversation's ``role:text`` lines, which stream through without being held."""
    held = digest = None
    for batch in batches:
        done = []
        for conversation, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if held != (conversation,):
                if held:
                    done.append((held[0], digest.hexdigest()))
                held, digest = (conversation,), hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield _digest_rows(done, batch.schema.field("conv_id").type)
    if held:
        yield _digest_rows([(held[0], digest.hexdigest())], batch.schema.field("conv_id").type)


def _digest_rows(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((kind, pa.string()))], ["conv_id", "repaired_sha256"])


def conversation_report(turns: DataFrame, conversations: DataFrame, part_bits: int = PART_BITS) -> DataFrame:
    """The faults of each conversation, its cheapest repair and a digest of the result.

    turns: (conv_id, turn, role, text), taken in the order of turn, role and text, NULL first. A NULL
    role or text counts as one space. The first of these faults counts: blank; duplicate, with role
    and text of an earlier turn; truncated, not ending in ``.``, ``!`` or ``?``. A repaired
    conversation is empty, or an optional system turn and pairs of user and assistant. Keeping a turn
    is free, changing its role costs 1, deleting it 2, inserting an empty turn 5, and a truncated turn
    that stays 5 more; blank and duplicate turns must go. Among equally cheap repairs the one whose
    letters (D, I, K, R) come first in the alphabet is taken.

    ``conversations`` has the conv_id of every conversation to report on, also of those without
    turns: these get zeros, an empty audit and the digest of an empty text. A NULL conv_id is an id
    like any other. Other columns are ignored.

    Returns (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256); gaps
    are turn numbers missing between the first and the last one, illegal the neighbours whose roles
    can't follow each other.
    """
    marked = marked_turns(turns)
    edits = conversation_edits(marked, part_bits)
    fault = F.floor(F.col("code") / 4)
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).cast("long")
    counts = [F.count_if(fault == k).alias(name) for k, name in enumerate(("truncated", "blank", "duplicate"), 1)]
    faults = marked.groupBy("conv_id").agg(gaps.alias("gaps"), *counts)
    letters = F.struct("part", F.array_join("edits.edit", "").alias("letters"))
    repairs = edits.groupBy("conv_id").agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), F.array_join(F.sort_array(F.collect_list(letters))["letters"], "").alias("audit")
    )
    kind = marked.schema["conv_id"].dataType.simpleString()
    rows = repaired_turns(marked, edits).repartition("conv_id").sortWithinPartitions("conv_id", "part", "step")
    digests = rows.select("conv_id", "role", "text").mapInArrow(_digests, f"conv_id {kind}, repaired_sha256 string")

    report = conversations.select("conv_id").distinct()
    for found in (faults, repairs, digests):
        found = found.withColumnRenamed("conv_id", "found_id")
        report = report.join(found, report["conv_id"].eqNullSafe(found["found_id"]), "left").drop("found_id")
    zeros = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0)
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return report.fillna(zeros | empty, [*zeros, *empty]).select("conv_id", *zeros, *empty)
