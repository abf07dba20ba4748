"""Repairing the structure of conversations: blank, repeated and cut-off messages and roles out of turn."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contentlens.llm.edit_tables import EditTables, illegal_neighbours
from contentlens.llm.storage import written

_SPACE = " \t\n\x0b\x0c\r"
_KEY = ["conv_id", "turn", "role", "text"]


def _nulls_first(turn: str) -> Column:
    return F.struct(F.col(turn).isNotNull(), F.col(turn))


def _messages(rows: DataFrame) -> DataFrame:
    """Each message with its first fault and its place; ``part`` holds a range of the order, so no conversation has to fit one task."""
    rows = rows.where("conv_id is not null").select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    rows = rows.groupBy(_KEY).agg(F.count("*").alias("copies"))
    first = rows.groupBy("conv_id", "role", "text").agg(F.min(_nulls_first("turn")).alias("first"))
    rows = rows.join(first, ["conv_id", "role", "text"]).withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    end = F.rtrim("text", F.lit(_SPACE))
    fault = (
        F.when(end == "", "blank")
        .when((F.col("copy") > 1) | (F.col("first") != _nulls_first("turn")), "duplicate")
        .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    order = [F.asc("conv_id"), F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")]
    ranged = rows.select(*_KEY, "copy", fault.alias("fault")).repartitionByRange(*order)
    ranged = written(ranged.withColumn("part", F.spark_partition_id()), "messages")
    place = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy(*order, "copy"))
    return ranged.withColumn("place", place - 1).drop("copy")


def _kind(role: Column, fault: Column) -> Column:
    """One letter for what the edits depend on: the role's initial, and whether the message is cut off or has to go."""
    initial = F.left(role, F.lit(1))
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return F.when(fault == "truncated", F.upper(initial)).when(fault.isNotNull(), F.translate(initial, "suao", "0123")).otherwise(initial)


def repair(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give every conversation the order (system), user, assistant, user, assistant, ... by the cheapest edits.

    ``messages`` has conv_id, turn, role and text.  A message keeps its place for free, takes
    another role for 3, goes for 4, and an empty message can be added anywhere for 3.  Blank and
    repeated messages (same role and text as an earlier one) have to go; one that doesn't end in
    ``.``, ``!`` or ``?`` costs 3 more if it stays.  Of equally cheap repairs, the one whose edits
    come first in the alphabet is taken.

    Returns two tables.  Conversations: conv_id, the counts ``gaps`` (turn numbers missing between
    the first and the last), ``blank``, ``duplicate``, ``truncated`` (each message counts for the
    first fault that holds) and ``illegal`` (messages after one that they must not follow), ``cost``
    and ``audit``, the initials of the edits keep, rerole, delete and insert.  Repaired messages:
    conv_id, ``part``, ``place`` and ``step``, which order them within it, role and text.

    Messages are taken by turn, null turns first, equal ones by role and text.  Null roles and
    texts count as empty; messages without a conv_id take no part.  A conversation's texts may
    be spread over many tasks; only one letter for each message comes together.
    """
    placed = _messages(messages)
    letters = placed.groupBy("conv_id", "part").agg(
        F.array_sort(F.collect_list(F.struct("place", _kind(F.col("role"), F.col("fault")).alias("kind")))).alias("kinds")
    )
    letters = letters.select("conv_id", F.struct("part", F.array_join("kinds.kind", "").alias("kinds")).alias("segment"))
    conversations = letters.groupBy("conv_id").agg(F.array_sort(F.collect_list("segment")).alias("segments"))
    id_type = messages.schema["conv_id"].dataType.simpleString()

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = EditTables()
        for batch in batches:
            rows = []
            for segments in batch.column("segments").to_pylist():
                kinds = "".join(s["kinds"] for s in segments).encode()
                cost, edits = tables.repair(kinds)
                starts = [0]
                for s in segments:
                    starts.append(starts[-1] + len(s["kinds"]))
                pieces = [{"part": s["part"], "edits": " ".join(edits[a:b])} for s, a, b in zip(segments, starts, starts[1:])]
                rows.append((illegal_neighbours(kinds), cost, "".join(e[::2] for e in edits), pieces))
            illegal, costs, audits, pieces = zip(*rows) if rows else [[]] * 4
            yield pa.record_batch({
                "conv_id": batch.column("conv_id"), "illegal": pa.array(illegal, pa.int64()), "cost": pa.array(costs, pa.int64()),
                "audit": pa.array(audits, pa.string()),
                "pieces": pa.array(pieces, pa.list_(pa.struct({"part": pa.int32(), "edits": pa.string()}))),
            })

    edited = written(conversations.mapInArrow(
        edit, f"conv_id {id_type}, illegal long, cost long, audit string, pieces array<struct<part:int,edits:string>>"
    ), "edits")
    faults = placed.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault").eqNullSafe(f)).alias(f) for f in ("blank", "duplicate", "truncated")),
    )
    summary = faults.join(edited, "conv_id").select(*faults.columns, "illegal", "cost", "audit")

    pieces = edited.select("conv_id", F.inline("pieces")).select("conv_id", "part", F.posexplode(F.split("edits", " ")).alias("place", "edits"))
    steps = F.transform(F.sequence(F.lit(1), F.length("edits"), F.lit(2)), lambda i: F.substring("edits", i, F.lit(2)))
    turns = placed.join(pieces, ["conv_id", "part", "place"]).select("conv_id", "part", "place", "role", "text", F.posexplode(steps).alias("step", "edit"))
    role = F.when(F.col("edit").endswith("u"), "user").when(F.col("edit").endswith("a"), "assistant").otherwise(F.col("role"))
    text = F.when(F.col("edit").startswith("I"), "").otherwise(F.col("text"))
    return summary, turns.where("edit <> 'D-'").select("conv_id", "part", "place", "step", role.alias("role"), text.alias("text"))
