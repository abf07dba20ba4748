"""Passages that repeat across documents, found by MinHash banding of overlapping paragraphs.

Copied text seldom keeps paragraph breaks, so a paragraph here is any run of
``PARAGRAPH`` words; neighbouring ones overlap.  Each band keys a paragraph by the
smallest hash of its word shingles.  As consecutive paragraphs mostly have the same
smallest shingle, a document posts only a few keys, and two documents that share a
paragraph share its keys in all bands.

The places that hold a key are then compared with each other by aligning the words
around them, so that inserted and dropped words don't hide a passage.  Places that a
chain of matches connects already aren't compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contentlens.llm.components import components
from contentlens.llm.storage import written
from contentlens.llm.text import WHITE_SPACE, mix, shingle_hashes, word_hashes

#: Words in a shingle and in a paragraph, and independent hash functions that key it.
SHINGLE, PARAGRAPH, BANDS = 5, 36, 2
#: Words in the shortest passage, and its least similarity: words aligned by all words of both sides.
PASSAGE, SIMILARITY = 50, 0.8
#: Places that are compared in one go; keys with more are compared part by part.
BLOCK_PLACES = 8192
#: Places of a key from which pairs are first bounded by what they share, the groups in which their pairs of
#: neighbouring words are counted, and the slots for their words.
MANY_PLACES, GROUPS, SLOTS = 32, 1024, 4096
#: Marks of the words before and after a place, and of their pairs, of which one lies across the place.
_WORD_SIDES, _PAIR_SIDES = (np.repeat(np.arange(len(n), dtype=np.uint64) << np.uint64(32), n) for n in ([PASSAGE, PASSAGE], [PASSAGE - 1, 1, PASSAGE - 1]))

#: Worth of an aligned word and cost of every word, in whole numbers: a stretch is similar if its sum isn't negative.
_GAIN, _COST = 9, 4
_WORDS_SHARED = [
    (both, other) for other in range(PASSAGE * 2) for both in [-(-_COST * (PASSAGE + other) // _GAIN)] if both <= min(PASSAGE, other)
]
#: Fewest words, and fewest pairs of neighbouring words, that two similar stretches share: every other word parts one pair.
_LEAST_WORDS = min(both for both, _ in _WORDS_SHARED)
_LEAST_PAIRS = min(3 * both - PASSAGE - other - 1 for both, other in _WORDS_SHARED)


def _paragraph_keys(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Paragraph keys of a text and the word where each one's shingle starts, for every place of a key.

    Where a shingle repeats within a paragraph's length, some of its places are left out,
    but every paragraph keeps one.
    """
    if len(words) < PASSAGE:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    shingles = shingle_hashes(words, SHINGLE)
    width = PARAGRAPH - SHINGLE + 1
    keys, places = [], []
    for band in range(BANDS):
        hashed = mix(shingles + np.uint64(band))
        paragraphs = np.lib.stride_tricks.sliding_window_view(hashed, width)
        at = np.unique(paragraphs.argmin(axis=1) + np.arange(len(paragraphs)))
        opens = np.append(True, (hashed[at[1:]] != hashed[at[:-1]]) | (np.diff(at) >= width))
        step = (at - at[opens][np.cumsum(opens) - 1]) // (width // 2)
        at = at[opens | np.append(True, np.diff(step) != 0) | np.append(opens[1:], True)]
        keys.append(hashed[at])
        places.append(at)
    return np.concatenate(keys).view(np.int64), np.concatenate(places)


def _words(data: bytes) -> np.ndarray:
    return word_hashes(data.lower(), WHITE_SPACE)


def _post(docs: DataFrame) -> DataFrame:
    """``key``, ``doc_id`` and ``place`` of every paragraph key."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_paragraph_keys(_words(data.as_py())) for data in batch.column(1)]
            counts = [len(keys) for keys, _ in found]
            yield pa.record_batch({
                "key": pa.array(np.concatenate([k for k, _ in found]) if found else [], pa.int64()),
                "doc_id": pa.array(np.repeat(batch.column(0).to_numpy(), counts), pa.int64()),
                "place": pa.array(np.concatenate([p for _, p in found]) if found else [], pa.int32()),
            })

    return written(docs.mapInArrow(post, "key long, doc_id long, place int"), "paragraphs")


def _surroundings(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """Add ``around``: 16-bit hashes of the words up to PASSAGE before and after each place (0: no word)."""
    places = shared.groupBy("doc_id").agg(F.collect_list(F.struct("key", "place", "parts")).alias("places"))
    texts = docs.join(places.hint("shuffle_hash"), "doc_id").select("doc_id", "data", "places")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, data, places in zip(*batch.columns):
                words = (_words(data.as_py()) % np.uint64(65535)).astype("<u2") + np.uint16(1)
                padded = np.concatenate([np.zeros(PASSAGE, "<u2"), words, np.zeros(PASSAGE, "<u2")])
                columns = places.values.flatten()
                at = columns[1].to_numpy()
                around = padded[at[:, None] + np.arange(2 * PASSAGE)]
                yield pa.record_batch({
                    "key": columns[0], "doc_id": pa.array(np.full(len(at), doc_id.as_py()), pa.int64()),
                    "place": columns[1], "parts": columns[2], "around": pa.array((x.tobytes() for x in around), pa.binary()),
                })

    return texts.mapInArrow(extract, "key long, doc_id long, place int, parts int, around binary")


def _common_words(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Longest common subsequences of the rows of ``one`` and ``two``, as bits.

    Bit j of column i is set where word j of ``two`` adds one to the length that the first
    i + 1 words of ``one`` reach.
    """
    wide = np.zeros((len(two), 64), "<u2")
    wide[:, :PASSAGE] = two
    equal = np.packbits(one[:, :, None] == wide[:, None, :], axis=2, bitorder="little").view("<u8")[:, :, 0]
    equal[one == 0] = 0
    rows = np.empty((PASSAGE, len(one)), np.uint64)
    free = np.full(len(one), ~np.uint64(0))
    for i in range(PASSAGE):
        used = free & equal[:, i]
        free = (free + used) | (free - used)
        rows[i] = ~free
    return rows.T


def _reach(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the first 0 to PASSAGE words of one side: best worth, and the words of both sides up to the last aligned one."""
    # The worth of each number of words of the other side, times 64 so that the number fits in: fewer words win ties.
    best = np.full((len(rows), PASSAGE + 1), 63, np.int16)
    worth = np.full(rows.shape, 63, np.int16)
    for word in range(PASSAGE):
        worth += (rows >> np.uint64(word) & np.uint64(1)).astype(np.int16) * np.int16(_GAIN * 64) - np.int16(_COST * 64 + 1)
        np.maximum(best[:, 1:], worth, out=best[:, 1:])
    other, best = 63 - (best & 63), best >> 6
    grows = np.diff(best, axis=1, prepend=best[:, :1]) > 0
    own = np.maximum.accumulate(np.where(grows, np.arange(PASSAGE + 1), 0), axis=1)
    return best - np.arange(PASSAGE + 1) * _COST, own, np.take_along_axis(other, own, axis=1)


def _align(one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows of ``one`` and ``two`` (words around a place) share a passage, and where.

    Any PASSAGE words of ``one`` around the place count if they and some words of ``two``
    are similar.  The second result has the first word and the end of their union on both
    sides, relative to the places.
    """
    equal = (one == two).all(axis=1)
    if equal.any():
        words = one[equal] > 0
        first, end = -words[:, :PASSAGE].sum(axis=1), words[:, PASSAGE:].sum(axis=1)
        others = np.flatnonzero(~equal)
        keep, found = _align(one[others], two[others])
        whole = end - first >= PASSAGE
        same = np.stack([first, end, first, end], axis=1)[whole]
        return np.concatenate([np.flatnonzero(equal)[whole], others[keep]]), np.concatenate([same, found])
    ahead = _common_words(one[:, PASSAGE:], two[:, PASSAGE:])
    back = _common_words(one[:, PASSAGE - 1 :: -1], two[:, PASSAGE - 1 :: -1])
    keep = np.flatnonzero(np.bitwise_count(ahead[:, -1]) + np.bitwise_count(back[:, -1]) >= _LEAST_WORDS)
    (ahead, own_end, other_end), (back, own_first, other_first) = _reach(ahead[keep]), _reach(back[keep])
    similar = back + ahead[:, ::-1] >= 0  # column k: k words before the place, the others after it
    first = PASSAGE - similar[:, ::-1].argmax(axis=1)
    end = PASSAGE - similar.argmax(axis=1)
    row = np.arange(len(keep))
    found = np.stack([-own_first[row, first], own_end[row, end], -other_first[row, first], other_end[row, end]], axis=1)
    whole = similar.any(axis=1) & (found[:, 1] - found[:, 0] >= PASSAGE) & (found[:, 3] - found[:, 2] >= PASSAGE)
    return keep[whole], found[whole]


class _Bounds:
    """What the surroundings of a key's places can share at most, before and after the place."""

    def __init__(self, around: np.ndarray):
        row, words = np.arange(len(around))[:, None], around.astype(np.uint64)
        one, two = words[:, :-1], words[:, 1:]
        pairs = np.sort(np.where((one > 0) & (two > 0), _PAIR_SIDES | one << np.uint64(16) | two, np.uint64(0)), axis=1)
        # A pair that repeats counts as another one each time, so that two rows share no more than the fewer of them.
        at = np.arange(pairs.shape[1])
        first = np.maximum.accumulate(np.where(np.diff(pairs, axis=1, prepend=np.uint64(0)) > 0, at, 0), axis=1)
        groups = (mix(pairs | (at - first).astype(np.uint64) << np.uint64(40)) % np.uint64(GROUPS)).astype(np.int64) + row * GROUPS
        self.pairs = np.bincount(groups[pairs > 0], minlength=len(around) * GROUPS).reshape(-1, GROUPS).astype(np.float32)
        self.slots = (mix(words | _WORD_SIDES) % np.uint64(SLOTS - 1)).astype(np.int64) + 1
        self.slots[around == 0] = 0
        self.known = np.zeros((len(around), SLOTS), bool)
        self.known[row, self.slots] = True
        self.known[:, 0] = False

    def may_match(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Whether rows ``one`` and ``two`` have enough words in common, far enough apart, to share a passage."""
        kept = np.zeros(len(one), bool)
        for at in range(0, len(one), 4096):
            row = np.arange(at, min(at + 4096, len(one)))
            own, reach = self._shared(one[row], two[row])
            far = reach >= PASSAGE
            row, own = row[far], own[far]
            other, reach = self._shared(two[row], one[row])
            kept[row] = (np.minimum(own, other).sum(axis=1) >= _LEAST_WORDS) & (reach >= PASSAGE)
        return kept

    def _shared(self, rows: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many words of each row its other one has on the same side, for both sides, and how far apart the outermost are."""
        known = self.known[others[:, None], self.slots[rows]]
        back, ahead = known[:, :PASSAGE], known[:, PASSAGE:]
        counts = np.stack([back.sum(axis=1), ahead.sum(axis=1)], axis=1)
        reach = np.where(counts > 0, PASSAGE - np.stack([back.argmax(axis=1), ahead[:, ::-1].argmax(axis=1)], axis=1), 0)
        return counts, reach.sum(axis=1)


def _candidates(
    starts: np.ndarray, low: int, high: int, root: np.ndarray, doc_ids: np.ndarray, bounds: dict[int, _Bounds]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of the low-th to high-th row of each block with later rows of it, unless connected or of one document."""
    sizes = np.diff(starts)
    few = np.flatnonzero((sizes > low + 1) & (sizes <= MANY_PLACES))
    for rank in range(low, min(high, MANY_PLACES)):
        blocks = few[sizes[few] > rank + 1]
        rest = sizes[blocks] - rank - 1
        one = np.repeat(starts[blocks] + rank, rest)
        two = one + 1 + np.arange(len(one)) - np.repeat(np.cumsum(rest) - rest, rest)
        new = (root[one] != root[two]) & (doc_ids[one] != doc_ids[two])
        yield one[new], two[new]
    for block, bound in bounds.items():
        start, size = starts[block], sizes[block]
        ids = doc_ids[start : start + size]
        for rank in range(low, min(high, size - 1), 256):
            ranks, roots = np.arange(rank, min(rank + 256, high, size - 1)), root[start : start + size]
            # Rows of the largest group need no comparison with each other.
            groups, members = np.unique(roots, return_counts=True)
            grouped = roots == groups[members.argmax()]
            for own, others in ((ranks[grouped[ranks]], np.flatnonzero(~grouped)), (ranks[~grouped[ranks]], np.arange(size))):
                if not len(own) or not len(others):
                    continue
                one, two = np.nonzero(bound.pairs[own] @ bound.pairs[others].T >= _LEAST_PAIRS)
                one, two = own[one], others[two]
                new = (one < two) & (roots[one] != roots[two]) & (ids[one] != ids[two])
                one, two = one[new], two[new]
                near = bound.may_match(one, two)
                yield one[near] + start, two[near] + start


def _connect(root: np.ndarray, one: np.ndarray, two: np.ndarray) -> None:
    """Update ``root`` as rows ``one`` and ``two`` are joined pair by pair."""
    while (root[one] != root[two]).any():
        to = np.arange(len(root))
        np.minimum.at(to, np.maximum(root[one], root[two]), np.minimum(root[one], root[two]))
        root[:] = to[root]


def _compare_blocks(starts: np.ndarray, doc_ids: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of rows that share a passage, and where; blocks of rows begin at ``starts``, which ends with their number.

    All pairs of a block are settled: compared, of one document, or connected by a chain of others.
    """
    root, sizes = np.arange(len(doc_ids)), np.diff(starts)
    bounds = {i: _Bounds(around[starts[i] : starts[i + 1]]) for i in np.flatnonzero(sizes > MANY_PLACES)}
    ones, twos, stretches = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros((0, 4), np.int64)]
    low, high = 0, 1
    while low < sizes.max(initial=0) - 1:
        for one, two in _candidates(starts, low, high, root, doc_ids, bounds):
            for at in range(0, len(one), 512):
                a, b = one[at : at + 512], two[at : at + 512]
                new = root[a] != root[b]
                a, b = a[new], b[new]
                keep, found = _align(around[a], around[b])
                a, b = a[keep], b[keep]
                _connect(root, a, b)
                ones.append(a)
                twos.append(b)
                stretches.append(found)
        low, high = high, 2 * high
    return np.concatenate(ones), np.concatenate(twos), np.concatenate(stretches)


def _match(around: DataFrame) -> DataFrame:
    """Stretches [first, end) around places that match others of their key; ``link`` is shared by those that match."""
    around = around.withColumn("id", F.xxhash64("doc_id", "place"))
    # With several parts, every two of them meet in a block of their own.
    part = F.pmod("id", "parts").cast("int")
    blocks = around.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    blocks = blocks.where("parts = 1 or part <> other").select(
        F.when(F.col("parts") == 1, F.col("key"))
        .otherwise(F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other"))).alias("block"),
        "id", "doc_id", "place", "around",
    )

    def compare(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        ids, doc_ids, places = (table[c].to_numpy() for c in ("id", "doc_id", "place"))
        words = np.frombuffer(b"".join(table["around"].to_pylist()), "<u2").reshape(-1, 2 * PASSAGE)
        one, two, found = _compare_blocks(starts, doc_ids, words)
        link, row = np.concatenate([one, one]), np.concatenate([one, two])
        stretch = np.concatenate([found[:, :2], found[:, 2:]]) + places[row][:, None]
        return pa.record_batch({
            "link": pa.array(ids[link]), "doc_id": pa.array(doc_ids[row]), "place": pa.array(places[row]),
            "first": pa.array(stretch[:, 0], pa.int64()), "end": pa.array(stretch[:, 1], pa.int64()),
        })

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            block = batch.column(0).to_numpy()
            new = np.flatnonzero(np.diff(block)) + 1
            if rest and rest[-1].column(0)[-1].as_py() != block[0]:
                new = np.append(0, new)
            if not len(new):
                rest.append(batch)
                continue
            whole = pa.Table.from_batches([*rest, batch.slice(0, new[-1])])
            rest = [batch.slice(new[-1])]
            yield compare(whole, _starts(whole))
        if rest:
            whole = pa.Table.from_batches(rest)
            yield compare(whole, _starts(whole))

    # Rows of a document are spread over the block, so that its first few rows meet all others.
    ordered = blocks.repartition("block").sortWithinPartitions("block", "id", "doc_id", "place")
    matched = ordered.mapInArrow(search, "link long, doc_id long, place int, first long, end long")
    return matched.groupBy("link", "doc_id", "place").agg(F.min("first").alias("first"), F.max("end").alias("end"))


def _starts(table: pa.Table) -> np.ndarray:
    """Where the blocks of a table begin, and its number of rows."""
    return np.concatenate([[0], np.flatnonzero(np.diff(table["block"].to_numpy())) + 1, [len(table)]])


def find_repeats(docs: DataFrame) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that occur in several documents, one row per occurrence.

    Returns doc_id; ``first_word`` and ``end_word``, positions [first, end) among the
    white-space separated words; ``passage``, the smallest doc_id of its group; and
    ``remove``, false for the first occurrence of each group only.  A passage has 50 words
    or more.  Any 50 of them around a common shingle, aligned in order with the other
    occurrence, have a similarity of at least 0.8 (aligned words by all words of both), so
    words may be changed, inserted or dropped; letter case of A-Z doesn't count.  Touching stretches of a document form one passage, and passages
    joined by any chain of matches one group.  Repetition within one document doesn't
    count.  Rows without id or text, and shorter texts, have no passages.
    """
    docs = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("data")
    )
    posted = _post(docs)
    common = posted.groupBy("key").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.ceil(F.count("*") / BLOCK_PLACES).cast("int").alias("parts")
    ).where("low <> high")
    # Written, so that the keys' shuffle files are gone before the texts are shuffled.
    shared = written(posted.join(common.select("key", "parts"), "key"), "shared")
    matched = _match(_surroundings(docs, shared))

    earlier = Window.partitionBy("doc_id").orderBy("first", "end", "link", "place").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("doc_id").orderBy("first", "end", "link", "place").rowsBetween(Window.unboundedPreceding, 0)
    opens = F.coalesce(F.col("first") > F.max("end").over(earlier), F.lit(True))
    matched = matched.withColumn("opens", opens.cast("int")).withColumn("nth", F.sum("opens").over(upto))
    matched = written(matched.withColumn("span", F.xxhash64("doc_id", "nth")), "matched")

    spans = matched.groupBy("span", "doc_id").agg(F.min("first").alias("first_word"), F.max("end").alias("end_word"))
    roots = components(matched.select("span", F.xxhash64("link").alias("by")))
    spans = spans.join(roots, spans["span"] == roots["node"], "left").withColumn("root", F.coalesce("root", "span"))
    kept = spans.groupBy("root").agg(F.min(F.struct("doc_id", "first_word")).alias("kept"))
    return spans.join(kept, "root").select(
        "doc_id", "first_word", "end_word", F.col("kept.doc_id").alias("passage"),
        (F.struct("doc_id", "first_word") != F.col("kept")).alias("remove"),
    )
