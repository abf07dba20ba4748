"""The history of every content, from its change events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contentlens.sources.sinks import stored

STATE_COLUMNS = ["change_type", "content_type", "title", "score", "published_at", "categories", "source_provider", "content_hash"]


def build_content_history(item_events: DataFrame) -> DataFrame:
    """One row for each state a content was in, valid from its event until the content's next event.

    Of several events with one timestamp the largest event id counts, which also removes
    redelivered copies.  A Deleted event only ends the state before it.

    Events are cut into ranges of (content id, time), so the many events of one busy content
    spread over several tasks.  Within a range the next event is the next row; the last row
    of a range looks at where the content's next range begins, of which there are few.
    """
    counting = item_events.groupBy("content_id", F.col("event_timestamp").alias("valid_from")).agg(
        F.max_by(F.struct(*STATE_COLUMNS), "event_id").alias("state")
    )
    ranged = counting.repartitionByRange("content_id", "valid_from").withColumn("_range", F.spark_partition_id())
    ranged = stored(ranged, "content_history")
    inside = Window.partitionBy("content_id", "_range").orderBy("valid_from")
    starts = ranged.groupBy("content_id", "_range").agg(F.min("valid_from").alias("_start"))
    starts = starts.withColumn("_next_range", F.lead("_start").over(Window.partitionBy("content_id").orderBy("_range")))
    borders = starts.where("_next_range is not null").select("content_id", "_range", "_next_range")
    ended = ranged.withColumn("_next", F.lead("valid_from").over(inside)).join(borders, ["content_id", "_range"], "left")
    return ended.where(~F.col("state.change_type").eqNullSafe("Deleted")).select(
        "content_id", "valid_from", F.coalesce("_next", "_next_range").alias("valid_to"), "state.*"
    )


def track_leaderboards(history: DataFrame, days: list[dt.date], n: int = 10) -> DataFrame:
    """The first ``n`` of every leaderboard at the end of each of ``days``, with their ranks on the day before.

    ``history`` comes from :func:`build_content_history`, in UTC; ``days`` are in order.  Boards are
    'all' and one for each content type, by score and then content id, both descending.  A previous rank
    counts over the whole board.  Only the few leaders of a board are ever sorted together: ranks
    of the day before are counts of better contents, added up where the contents lie.
    """
    ends = F.array(*(F.struct(F.lit(i).alias("number"), F.lit(d).alias("day")) for i, d in enumerate(days)))

    def stands(day: Column) -> Column:
        midnight = F.date_add(day["day"], 1).cast("timestamp")
        return (F.col("valid_from") < midnight) & (F.col("valid_to").isNull() | (F.col("valid_to") >= midnight))

    states = history.where("score is not null").select(
        "content_id", "title", "score", F.array(F.lit("all"), "content_type").alias("boards"), F.explode(F.filter(ends, stands)).alias("end")
    ).select("end.*", F.explode("boards").alias("board"), "content_id", "title", "score")
    order = Window.partitionBy("number", "board").orderBy(F.desc("score"), F.desc("content_id"))
    leaders = states.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    leaders = stored(leaders, "leaders")  # at most n rows for each board and day
    # Where each leader stood the day before, and how many stood above it there.
    before = leaders.select((F.col("number") - 1).alias("number"), "board", "content_id")
    stood = stored(states.join(before, ["number", "board", "content_id"], "left_semi").select("number", "board", "content_id", "score"), "stood")
    marks = stood.groupBy("number", "board").agg(F.array_sort(F.collect_list(F.struct("score", "content_id"))).alias("marks"))
    place = F.struct("score", "content_id")
    above = [F.count_if(place > F.get("marks", F.lit(i))).alias(f"above_{i}") for i in range(n)]
    counted = states.join(marks, ["number", "board"]).groupBy("number", "board").agg(F.first("marks").alias("marks"), *above)
    ranks = counted.select(
        (F.col("number") + 1).alias("number"), "board", F.inline(F.arrays_zip(F.col("marks"), F.array(*(f"above_{i}" for i in range(n))).alias("above")))
    ).where("marks is not null").select("number", "board", "marks.content_id", (F.col("above") + 1).alias("previous_rank"))
    return leaders.join(ranks, ["number", "board", "content_id"], "left").select(
        "day", "board", F.col("rank").cast("bigint"), "content_id", "title", "score", "previous_rank")
