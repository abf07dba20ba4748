"""Exact self-join of documents on the Jaccard similarity of their word n-grams.

Two sets can only be similar if they share one of the elements that come first in a
common order (rarest first, so that frequent passages stay out).  Elements that several
sets share this way form blocks.  Each set is first compared with one other set of each
block; what is then still unconnected is searched with an R-tree over count vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentlens.llm.components import components
from contentlens.llm.count_tree import CountTree, needed_overlap
from contentlens.llm.storage import written
from contentlens.llm.text import WHITE_SPACE, mix, shingle_hashes, word_hashes

#: Words in an n-gram, and the least similarity in percent.
SHINGLE, PERCENT = 5, 80
#: Fewest groups of elements counted in a set's point; larger sets have a group for every element or two.
GROUPS = 256
#: Neighbouring groups that the R-tree counts as one; the pairs it finds are bounded by all groups.
MERGED = 4
#: Pairs bounded at once.
PAIRS = 4096
#: Cells of the table that estimates how frequent an element is.
CELLS = 1 << 18
#: Sets of a block that one R-tree holds; larger blocks are searched part by part.
BLOCK_SETS = 2048


def _set_of(data: bytes) -> np.ndarray:
    """Distinct n-gram hashes of a whole text, ascending."""
    return np.unique(shingle_hashes(word_hashes(data.lower(), WHITE_SPACE), SHINGLE))


def _key_of(elements: np.ndarray) -> int:
    """A hash of the whole set, equal for equal sets."""
    return int(mix(np.array([np.bitwise_xor.reduce(mix(elements)) + np.uint64(len(elements))]))[0].view(np.int64))


def _point_of(elements: np.ndarray) -> bytes:
    """Element counts by hash group, one byte each; the number of groups is a power of two."""
    groups = GROUPS
    while groups < len(elements):
        groups *= 2
    while True:
        counts = np.bincount(((elements >> np.uint64(32)) % np.uint64(groups)).astype(np.int64), minlength=groups)
        if counts.max(initial=0) < 256:
            return counts.astype(np.uint8).tobytes()
        groups *= 2


def _fold(point: bytes, groups: int) -> np.ndarray:
    """A point with its groups merged into fewer."""
    return np.frombuffer(point, np.uint8).reshape(-1, groups).sum(axis=0, dtype=np.int64)


def _may_overlap(one: bytes, two: bytes) -> bool:
    """Whether the summed minima of two points leave room for the least similarity."""
    groups = min(len(one), len(two))
    one, two = _fold(one, groups), _fold(two, groups)
    return np.minimum(one, two).sum() * (100 + PERCENT) >= needed_overlap(one.sum(), two.sum(), PERCENT)


def _describe(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, set key and point; and rows that hold element counts only."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, np.uint32)
        for batch in batches:
            sizes, keys, points = [], [], []
            for data in batch.column(1):
                elements = _set_of(data.as_py() or b"")
                np.add.at(cells, elements % np.uint64(CELLS), np.uint32(1))
                sizes.append(len(elements))
                keys.append(_key_of(elements) if len(elements) else None)
                points.append(_point_of(elements))
            yield pa.record_batch({
                "doc_id": batch.column(0), "n_shingles": pa.array(sizes, pa.int64()), "set": pa.array(keys, pa.int64()),
                "point": pa.array(points, pa.binary()), "cells": pa.nulls(len(sizes), pa.binary()),
            })
        yield pa.record_batch({
            "doc_id": pa.nulls(1, pa.int64()), "n_shingles": pa.nulls(1, pa.int64()), "set": pa.nulls(1, pa.int64()),
            "point": pa.nulls(1, pa.binary()), "cells": pa.array([cells.tobytes()], pa.binary()),
        })

    schema = "doc_id long, n_shingles long, set long, point binary, cells binary"
    return written(docs.mapInArrow(describe, schema), "sets", compression="zstd")


def _frequency_ranks(described: DataFrame) -> np.ndarray:
    """For each cell, how frequent its elements are, on a logarithmic scale from 0 to 255."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.uint64)
        for batch in batches:
            for cells in batch.column(0):
                total += np.frombuffer(cells.as_py(), np.uint32)
        yield pa.record_batch({"cells": pa.array([total.tobytes()], pa.binary())})

    counts = described.where("cells is not null").select("cells")
    rows = counts.coalesce(4).mapInArrow(add, "cells binary").collect()  # at most four rows of fixed size
    total = np.sum([np.frombuffer(r.cells, np.uint64) for r in rows], axis=0, dtype=np.float64) + np.zeros(CELLS)
    return np.minimum(8 * np.log2(1 + total), 255).astype(np.uint8)


def _first_elements(docs: DataFrame, ranks: np.ndarray) -> DataFrame:
    """``element`` and ``set``: of each set as many elements, rarest first, as any similar set must share one of."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in batches:
            elements, keys = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for data in batch.column(1):
                found = _set_of(data.as_py() or b"")
                if not len(found) or (key := _key_of(found)) in done:
                    continue
                done.add(key)
                count = len(found) + 1 + -len(found) * PERCENT // 100  # size - ceil(percent of it) + 1
                order = np.argsort(shared.value[found % np.uint64(CELLS)], kind="stable")
                elements.append(found[order[:count]])
                keys.append(np.full(count, key))
            yield pa.record_batch({
                "element": pa.array(np.concatenate(elements).view(np.int64)), "set": pa.array(np.concatenate(keys)),
            })

    return written(docs.mapInArrow(post, "element long, set long"), "elements")


def _elements_of(docs: DataFrame, described: DataFrame, wanted: DataFrame) -> DataFrame:
    """``set`` and its ``elements`` for the wanted sets, from one document each."""
    first = described.where("set is not null").groupBy("set").agg(F.min("doc_id").alias("first"))
    first = first.join(wanted, "set", "left_semi").select("first").distinct()
    texts = docs.join(first.hint("shuffle_hash"), F.col("doc_id") == F.col("first"), "left_semi")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x for x in (_set_of(data.as_py() or b"") for data in batch.column(1)) if len(x)]
            yield pa.record_batch({
                "set": pa.array([_key_of(x) for x in found], pa.int64()),
                "elements": pa.array([x.tobytes() for x in found], pa.binary()),
            })

    return written(texts.mapInArrow(extract, "set long, elements binary"), "elements-of").dropDuplicates(["set"])


def _with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    one = table.select(F.col("set").alias("a"), F.col(column).alias("of_a"))
    two = table.select(F.col("set").alias("b"), F.col(column).alias("of_b"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "of_a", "of_b")


def _likely(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets whose points leave room for the least similarity."""

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [_may_overlap(*x) for x in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return _with_both(pairs, points, "point").mapInArrow(bound, "a long, b long")


def _similar(likely: DataFrame, docs: DataFrame, described: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets that are similar, compared element by element."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(batch.column(2), batch.column(3)):
                one, two = np.frombuffer(one.as_py(), np.uint64), np.frombuffer(two.as_py(), np.uint64)
                overlap = len(one) + len(two) - len(np.unique(np.concatenate([one, two])))
                keep.append(overlap * (100 + PERCENT) >= needed_overlap(len(one), len(two), PERCENT))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    likely = written(likely, "likely")
    wanted = likely.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    elements = _elements_of(docs, described, wanted)
    return written(_with_both(likely, elements, "elements").mapInArrow(compare, "a long, b long"), "similar")


def _search_blocks(blocks: DataFrame, points: DataFrame) -> DataFrame:
    """Likely pairs (a, b) within blocks of ``element`` and ``set`` that ``root`` doesn't connect yet."""
    open_blocks = blocks.groupBy("element").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("sets"),
        F.sum(F.xxhash64("set").cast("decimal(20,0)")).alias("members"),
    ).where("low <> high")
    # Many elements are shared by just the same sets; one block stands for them all.
    open_blocks = open_blocks.groupBy("members", "sets").agg(F.min("element").alias("element"))
    parts = F.ceil(F.col("sets") / BLOCK_SETS).cast("int")
    members = blocks.join(open_blocks, "element").withColumn("part", F.pmod(F.xxhash64("set"), parts).cast("int"))
    # Part p meets every part from p on, in a cell (smaller part, larger part) of its own.
    cells = members.select("element", "set", "root", "part", F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    cells = cells.select(
        F.xxhash64("element", F.least("part", "other"), F.greatest("part", "other")).alias("cell"),
        (F.col("part") <= F.col("other")).alias("held"), (F.col("part") >= F.col("other")).alias("asks"), "set", "root",
    ).join(points, "set")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _ended(batches):
            table = rest if batch is None else pa.Table.from_batches([batch]) if rest is None else pa.concat_tables(
                [rest, pa.Table.from_batches([batch])]
            )
            if table is None or not len(table):
                continue
            cell = table["cell"].to_numpy()
            starts = np.append(np.flatnonzero(np.diff(cell, prepend=cell[0] - 1)), len(cell))
            whole = len(starts) - 1 if batch is None else len(starts) - 2
            rest = table.slice(starts[whole]) if batch is not None else None
            found = [_search_cell(table.slice(a, b - a)) for a, b in zip(starts[:whole], starts[1 : whole + 1])]
            if found:
                pairs = np.unique(np.concatenate([np.stack(x, axis=1) for x in found]), axis=0)
                yield pa.record_batch({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})

    ordered = cells.repartition("cell").sortWithinPartitions("cell")
    return ordered.mapInArrow(search, "a long, b long").distinct()


def _ended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches, then None."""
    yield from batches
    yield None


def _leave_room(points: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """For pairs of rows of ``points``, whether the summed minima leave room for the least similarity."""
    needed = needed_overlap(*(points.sum(axis=1, dtype=np.int64)[x] for x in (one, two)), PERCENT)
    most = [np.zeros(0, np.int64)]
    for start in range(0, len(one), PAIRS):
        part = slice(start, start + PAIRS)
        most.append(np.minimum(points[one[part]], points[two[part]]).sum(axis=1, dtype=np.int64))
    return np.concatenate(most) * (100 + PERCENT) >= needed


def _search_cell(cell: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    sets, roots = cell["set"].to_numpy(), cell["root"].to_numpy()
    held, asks = cell["held"].to_numpy(), cell["asks"].to_numpy()
    raw = cell["point"].to_pylist()
    groups = np.array([len(x) for x in raw])
    pairs = []
    # Similar sets have equally many groups, or one has twice as many as the other.
    for width in np.unique(groups):
        near = np.flatnonzero((groups == width) | (groups == 2 * width))
        points = np.array([_fold(raw[i], width) for i in near], np.uint16)
        merged = points.reshape(len(near), -1, MERGED).sum(axis=2, dtype=np.int64)
        tree_rows, query_rows = np.flatnonzero(held[near]), np.flatnonzero(asks[near])
        query, row = CountTree(merged[tree_rows], PERCENT).pairs(merged[query_rows])
        query, row = query_rows[query], tree_rows[row]
        one, two = near[query], near[row]
        new = (roots[one] != roots[two]) & (np.minimum(groups[one], groups[two]) == width)
        query, row = query[new], row[new]
        room = _leave_room(points, query, row)
        pairs.append((sets[near[query[room]]], sets[near[row[room]]]))
    one, two = (np.concatenate(x) for x in zip(*pairs))
    return np.minimum(one, two), np.maximum(one, two)


def group_similar(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs`` (doc_id, text).

    A document's set holds its distinct runs of five lower-cased words; with fewer words,
    all of them as one run.  Documents link when 100 times the overlap of their sets is at
    least 80 times the union.  ``component_id`` is the smallest doc_id reachable by links,
    itself included.  Texts that are null or without words have empty sets and link with
    nothing.  Rows without an id take no part; their component is null.  No link between
    different texts is lost; copies are compared once.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("data"))
    described = _describe(docs)
    rows = described.where("cells is null")
    points = written(rows.where("set is not null").groupBy("set").agg(F.first("point").alias("point")), "points")

    posted = _first_elements(docs, _frequency_ranks(described))
    common = posted.groupBy("element").agg(
        F.min("set").alias("low"), F.max("set").alias("high"), F.count("*").alias("sets")
    ).where("low <> high")
    shared = written(posted.join(common.select("element", "sets"), "element").distinct(), "shared")
    # A text that many near copies derive from shares more with them than they do with each other.
    centrality = shared.groupBy("set").agg(F.sum("sets").alias("shares"))
    central = shared.join(centrality, "set").groupBy("element").agg(F.max(F.struct("shares", "set")).alias("most"))
    shared = shared.select("element", "set")
    first_pairs = shared.join(central, "element").where("set <> most.set").select(
        F.least("set", "most.set").alias("a"), F.greatest("set", "most.set").alias("b")
    ).distinct()
    links = _similar(_likely(first_pairs, points), docs, described)

    roots = components(links)
    blocks = shared.join(roots, shared["set"] == roots["node"], "left").select(
        "element", "set", F.coalesce("root", "set").alias("root")
    )
    more = _similar(_search_blocks(blocks, points), docs, described)
    if more.take(1):
        roots = components(links.union(more))
    firsts = rows.where("set is not null").groupBy("set").agg(F.min("doc_id").alias("first"))
    named = firsts.join(roots, firsts["set"] == roots["node"], "left").select(
        "set", "first", F.coalesce("root", "set").alias("root")
    )
    smallest = named.groupBy("root").agg(F.min("first").alias("smallest"))
    named = named.join(smallest, "root").select("set", "smallest")
    return rows.join(named, "set", "left").select(
        "doc_id", "n_shingles", F.when(F.col("set").isNull() | F.col("doc_id").isNull(), F.col("doc_id"))
        .otherwise(F.col("smallest")).alias("component_id"),
    )
