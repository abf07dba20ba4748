"""Mixing sources to target token weights by entropy balancing.

Every document gets a rate, its expected number of copies.  Among all rates that give
each source its target number of tokens, entropy balancing takes those closest to the
prior rates; they are the priors, exponentially tilted by one multiplier per source.
Newton iterations on the convex dual find the multipliers, from token sums alone.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contentlens.llm.storage import running_totals, written

#: Newton steps in one job, and the relative error in tokens at which they end.
STEPS, TOLERANCE = 8, 1e-9

#: Most sources whose figures, a row of fixed size each, are broadcast; beyond, joins on the source shuffle.
BROADCAST_SOURCES = 50_000

_WORD = r"[^\x20\x09-\x0D]+"


@dataclasses.dataclass(frozen=True)
class MixTargets:
    """Sources, ordered by code point with null last, take ``weights`` in turn.

    Together they get ``share`` times the tokens there are, split by weight; no source
    gets more than ``max_repeats`` times its own tokens, and what that frees is shared
    out again by weight.
    """

    weights: tuple[float, ...] = (3.0, 1.0, 2.0)
    share: float = 1.5
    max_repeats: int = 2


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)).cast("long"), F.lit(0).cast("long"))


def source_targets(sizes: DataFrame, mix: MixTargets) -> DataFrame:
    """``source``, ``source_size`` and ``target`` in tokens, from rows of ``source`` and ``size``."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = running_totals(sources, [F.col("source").asc_nulls_last()], {"place": F.lit(1)}, "sources")
    weights = F.array(*(F.lit(float(w)) for w in mix.weights))
    sources = sources.select(
        "source", "source_size",
        weights[(F.col("place") % len(mix.weights)).cast("int")].alias("weight"),
        (F.lit(float(mix.max_repeats)) * F.col("source_size")).alias("most"),
    )
    # Sources reach their ceiling in the order of ceiling by weight.  One is full if the
    # budget and weight left by those before it would take it there.
    fullness = F.col("most") / F.col("weight")
    sources = running_totals(
        sources, [fullness, F.col("source")], {"most_before": F.col("most"), "weight_before": F.col("weight")}, "ceilings"
    )
    budget = F.lit(mix.share) * sources.agg(F.sum("source_size")).scalar()
    level = (budget - F.col("most_before")) / (sources.agg(F.sum("weight")).scalar() - F.col("weight_before"))
    leveled = sources.select("*", level.alias("level"), (fullness <= level).alias("full"))
    shared = leveled.where("not full").agg(F.min_by("level", F.struct(fullness, F.col("source")))).scalar()
    target = F.when(F.col("full"), F.col("most")).otherwise(F.least(F.col("most"), F.col("weight") * shared))
    return written(leveled.select("source", "source_size", target.alias("target")), "targets")


def _newton_step(sums: DataFrame, ceiling: float) -> DataFrame:
    """One safeguarded Newton step for each source's multiplier on rows of (source, prior, tokens)."""
    source = Window.partitionBy("source")
    rate = F.least(F.lit(ceiling), F.col("prior") * F.exp("tilt"))
    sums = sums.withColumns({
        "excess": F.sum(F.col("tokens") * rate).over(source) - F.col("target"),
        "slope": F.sum(F.when(rate < ceiling, F.col("tokens") * rate).otherwise(0.0)).over(source),
    })
    low = F.when(F.col("excess") < 0, F.col("tilt")).otherwise(F.col("low"))
    high = F.when(F.col("excess") > 0, F.col("tilt")).otherwise(F.col("high"))
    newton = F.col("tilt") - F.col("excess") / F.col("slope")
    inside = (F.col("slope") > 0) & (newton > low) & (newton < high)
    moved = F.when(inside, newton).otherwise((low + high) / 2)
    done = F.abs("excess") <= TOLERANCE * F.greatest(F.col("target"), F.lit(1.0))
    return sums.withColumns({"low": low, "high": high, "tilt": F.when(done, F.col("tilt")).otherwise(moved), "done": done})


def tilts(sizes: DataFrame, targets: DataFrame, ceiling: float) -> DataFrame:
    """``targets`` with ``tilt``: rates of ``least(ceiling, prior * exp(tilt))`` meet each source's target."""
    sums = sizes.groupBy("source", "prior").agg(F.sum("size").cast("double").alias("tokens"))
    same = sums["source"].eqNullSafe(targets["source"])
    sums = sums.join(targets, same).select(
        sums["source"], "source_size", "target", "prior", "tokens", F.lit(0.0).alias("tilt"),
        F.lit(-60.0).alias("low"), F.lit(60.0).alias("high"), F.lit(False).alias("done"),
    )
    columns = sums.columns
    while True:
        for _ in range(STEPS):
            sums = _newton_step(sums, ceiling).select(columns)
        sums = written(sums, "tilts")
        # A target of no tokens is met only in the limit, so a closed bracket ends the search as well.
        if not sums.where("not done and high - low > 1e-12").take(1):
            break
    return sums.groupBy("source", "source_size", "target").agg(F.max("tilt").alias("tilt"))


def plan_mix(docs: DataFrame, size: Column, mix: MixTargets, prior: Column | None = None) -> DataFrame:
    """Add ``mixed`` to every row of ``docs`` (with ``doc_id``, ``text`` and ``source``).

    ``mixed`` is a struct: ``size`` in tokens, its ``source_size`` and ``target``, and
    ``taken``, the tokens that the mix takes of it, copies counted.  A rate is rounded
    down to whole copies; documents then get one more copy in a fixed random order, by
    chances equal to the fractions cut off, until the next would take their source past its
    target.  One more copy then goes to the document whose size comes nearest to what is
    missing, if it helps.  Reruns agree.  Equal rows are treated alike.  Null texts have size 0; rows with a
    null source are a source of their own.  An empty table gives no rows.
    """
    row = F.struct(
        size.alias("size"),
        F.coalesce(prior if prior is not None else F.lit(1.0), F.lit(0.0)).alias("prior"),
        (F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) / float(1 << 40)).alias("chance"),
    )
    docs = docs.select("*", row.alias("__row"))
    sizes = written(docs.select("source", "__row.*"), "sizes")
    ceiling = float(mix.max_repeats)
    plan = written(tilts(sizes, source_targets(sizes, mix), ceiling), "plan")
    # One source may hold most documents, so a join that shuffles on the source is the second choice.
    few = plan.count() <= BROADCAST_SOURCES

    def by_source(table: DataFrame) -> DataFrame:
        return F.broadcast(table) if few else table

    rate = F.least(F.lit(ceiling), F.col("prior") * F.exp("tilt"))
    whole = F.floor(rate)
    turn = F.when(rate > whole, F.col("chance") / (rate - whole))  # null: no further copy
    joined = sizes.join(by_source(plan.withColumnRenamed("source", "__source")), F.col("source").eqNullSafe(F.col("__source")))
    turns = joined.groupBy("source", turn.alias("turn")).agg(
        F.sum("size").alias("tokens"), F.count("*").alias("rows"), F.sum(whole * F.col("size")).alias("whole")
    )
    order = [F.col("source"), F.col("turn").asc_nulls_last()]
    turns = running_totals(turns, order, {"before": F.col("tokens")}, "turns")
    firsts = turns.groupBy("source").agg(F.min("before").alias("first"), F.sum("whole").alias("whole"))
    needs = plan.join(firsts.withColumnRenamed("source", "__source"), plan["source"].eqNullSafe(F.col("__source"))).select(
        plan["source"].alias("__source"), "source_size", "target", "tilt", "first",
        F.greatest(F.round(F.col("target") - F.col("whole")), F.lit(0.0)).cast("long").alias("need"),
    )
    left = F.col("need") - (F.col("before") - F.col("first"))
    last = turns.where("turn is not null").join(by_source(needs), F.col("source").eqNullSafe(F.col("__source"))).where(
        (left > 0) & (left <= F.col("tokens"))
    ).select(F.col("source").alias("__last"), F.col("turn").alias("last_turn"), left.alias("rest"))
    # What is missing when the next document would be too much goes to the one that fits best.
    rest = F.col("rest")
    miss = F.abs(F.col("tokens") - rest)
    last = turns.join(by_source(last), F.col("source").eqNullSafe(F.col("__last"))).where("turn >= last_turn")
    last = last.groupBy("__last", "last_turn").agg(
        F.min_by(F.when(miss < rest, F.col("turn")), F.struct(miss, F.col("turn"))).alias("fit_turn")
    )
    needs = written(needs.join(last, F.col("__source").eqNullSafe(F.col("__last")), "left").drop("__last"), "mix")

    at = F.struct(*(F.col(c) for c in needs.columns)).alias("__plan")
    planned = docs.join(by_source(needs.select("__source", at)), docs["source"].eqNullSafe(F.col("__source")))
    rate = F.least(F.lit(ceiling), F.col("__row.prior") * F.exp("__plan.tilt"))
    whole = F.floor(rate)
    turn = F.when(rate > whole, F.col("__row.chance") / (rate - whole))
    size = F.col("__row.size")
    last_turn = F.coalesce("__plan.last_turn", F.when(F.col("__plan.need") > 0, F.lit(float("inf"))), F.lit(-1.0))
    extra = (
        F.when(turn < last_turn, size)
        .when(turn == F.col("__plan.fit_turn"), size)
        .otherwise(F.lit(0))
    )
    mixed = F.struct(
        size.alias("size"), F.col("__plan.source_size").alias("source_size"), F.col("__plan.target").alias("target"),
        (whole * size + extra).cast("long").alias("taken"),
    )
    return planned.select(*(docs[c] for c in docs.columns if c != "__row"), mixed.alias("mixed"))


def repeat_documents(docs: DataFrame, mix: MixTargets) -> DataFrame:
    """The mixed corpus itself: each document as often as the mix takes it, with the columns of ``docs``.

    Equal rows are treated alike.  Documents without words are never taken.
    """
    planned = plan_mix(docs, word_count(F.col("text")), mix)
    size, taken = F.col("mixed.size"), F.col("mixed.taken")
    copies = F.array_repeat(F.lit(True), (taken / size).cast("int"))
    return planned.where(taken > 0).select("*", F.explode(copies).alias("__copy")).select(docs.columns)
