"""Scoring texts with a probabilistic suffix tree learned from the corpus.

The tree's states are contexts: runs of one or more words.  A context is retained where the
words that follow it differ enough from those that follow its shorter suffix.  Each state's
distribution is smoothed with that of its suffix, down to plain word frequencies, and a word
is scored in the state of the longest retained context before it.

Neither the counts nor the tree ever exist in one place.  Tasks hold the corpus in blocks of
whole texts.  A block asks for the corpus-wide sums of the runs that it holds; Spark brings
the same run of all blocks together, adds up and returns the sums.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentlens.llm.storage import in_parts, written
from contentlens.llm.text import WHITE_SPACE, mix, word_hashes

#: Closes every text; it is scored like a word.
_END = np.uint64(1)
_RUN = np.uint64(0x9E3779B97F4A7C15)
#: Bits by which single words, and runs of several, are told apart.
_WORD_BITS, _RUN_BITS = 64, 48
_BLOCK = "ids array<string>, training array<boolean>, sizes array<long>, dictionary binary, codes binary"
_ASKED = "part long, run int, block long, keys binary, amounts binary"
_TOLD = "block long, run int, part long, sums binary, distinct long"


@dataclasses.dataclass(frozen=True)
class TreeOptions:
    """``depth``: words of the longest context.  ``weight``: how many observations the shorter suffix counts for.

    A context is retained if it predicts its own following words, each left out in turn,
    better than its suffix by ``least_gain`` in all (natural logarithm of the likelihood).
    ``block_words`` bounds what a task holds, unless a single text is longer.
    """

    depth: int = 2
    weight: float = 100.0
    least_gain: float = 2.0
    block_words: int = 700_000


def _packed(values: np.ndarray) -> bytes:
    """The bytes of ``values`` by significance, so that leading zeros compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _to_block(texts: list[tuple[str, bool, np.ndarray]]) -> pa.RecordBatch:
    ids, training, words = zip(*texts)
    dictionary, codes = np.unique(np.concatenate(words), return_inverse=True)
    row = {
        "ids": list(ids), "training": list(training), "sizes": [len(x) for x in words],
        "dictionary": _packed(np.diff(dictionary, prepend=np.uint64(0))), "codes": _packed(codes.astype(np.uint32)),
    }
    kinds = {"ids": pa.list_(pa.string()), "training": pa.list_(pa.bool_()), "sizes": pa.list_(pa.int64())}
    return pa.record_batch({k: pa.array([v], kinds.get(k, pa.binary())) for k, v in row.items()})


def _coarse(values: np.ndarray) -> np.ndarray:
    """To two significant digits, which is enough for a threshold; the zeros left behind compress away."""
    return (values.astype(np.float32).view(np.uint32) & np.uint32(0xFFFF0000)).view(np.float32)


class Block:
    """The words of some texts, and the runs of words that end at each of them."""

    def __init__(self, ids: list[str], training: list[bool], sizes: list[int], dictionary: bytes, codes: bytes):
        self.ids, self.sizes = ids, np.array(sizes, np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self._words = np.cumsum(_unpacked(dictionary, np.uint64), dtype=np.uint64)[_unpacked(codes, np.uint32)]
        self.training = np.repeat(np.array(training, bool), self.sizes)
        self._place = np.arange(len(self._words)) - np.repeat(self.starts, self.sizes)

    def runs(self, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For runs of 1, 2, ... words: where one ends, the different ones in order, and which of them ends there."""
        run = self._words
        for size in range(1, longest + 1):
            ends = np.flatnonzero(self._place >= size - 1)
            kept = run[ends] if size == 1 else run[ends] >> np.uint64(64 - _RUN_BITS)
            different, which = np.unique(kept, return_inverse=True)
            yield ends, different, which
            longer = np.zeros_like(run)
            longer[1:] = mix(run[:-1] * _RUN + self._words[1:])
            run = longer


def _block(rows: pa.RecordBatch | pa.Table) -> tuple[int, Block]:
    row = rows.to_pylist()[0]
    return row.pop("block"), Block(**row)


def _asked(block: int, run: int, keys: np.ndarray, amounts: np.ndarray, parts: int) -> Iterator[dict]:
    """Rows that ask for the sums of sorted ``keys``; equal ranges of key values go to each of ``parts``."""
    bits = _WORD_BITS if run == 1 else _RUN_BITS
    part = (keys >> np.uint64(bits - 32)) * np.uint64(parts) >> np.uint64(32)
    edges = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
    for i in np.flatnonzero(np.diff(edges)):
        own = slice(edges[i], edges[i + 1])
        yield {
            "part": int(i), "run": run, "block": block,
            "keys": _packed(np.diff(keys[own], prepend=np.uint64(0))), "amounts": _packed(amounts[own]),
        }


def _asked_batch(rows: list[dict]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
    names = ["part", "run", "block", "keys", "amounts"]
    return pa.record_batch([pa.array([r[n] for r in rows], k) for n, k in zip(names, kinds)], names=names)


def _summed(asked: DataFrame, kind: type, answer: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Add up what all blocks know about each key and tell every block that asked the ``answer`` to it."""

    def add(group: pa.Table) -> pa.Table:
        keys = [np.cumsum(_unpacked(x, np.uint64), dtype=np.uint64) for x in group["keys"].to_pylist()]
        amounts = np.concatenate([_unpacked(x, kind) for x in group["amounts"].to_pylist()])
        different, which = np.unique(np.concatenate(keys), return_inverse=True)
        sums = answer(np.bincount(which, weights=amounts, minlength=len(different)))
        told = np.split(sums[which], np.cumsum([len(x) for x in keys])[:-1])
        return pa.table({
            "block": group["block"], "run": group["run"], "part": group["part"],
            "sums": pa.array([_packed(x) for x in told], pa.binary()),
            "distinct": pa.array([int((sums > 0).sum())] * len(told), pa.int64()),
        })

    return asked.groupBy("part", "run").applyInArrow(add, _TOLD)


def _sums(told: pa.Table, run: int, kind: type) -> np.ndarray:
    """What a block was told about its runs of ``run`` words, in the order in which it asked."""
    own = told.filter(pc.equal(told["run"], run)).select(["part", "sums"]).sort_by("part")
    return np.concatenate([np.zeros(0, kind), *(_unpacked(x.as_py(), kind) for x in own["sums"])])


@dataclasses.dataclass(frozen=True)
class _Level:
    """What the contexts of one length say about the words after them.

    ``words`` are the places of these words in the block, ``context`` numbers the context
    before each among ``contexts``, and ``seen`` says how often that was met in training.
    ``chance`` is each word's probability, and ``gain`` the logarithm of what a training word
    gains over the next shorter context where neither learns from the word itself.
    """

    words: np.ndarray
    contexts: np.ndarray
    context: np.ndarray
    seen: np.ndarray
    chance: np.ndarray
    gain: np.ndarray

    def per_context(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.context, weights=values, minlength=len(self.contexts))

    @property
    def repeated(self) -> np.ndarray:
        """Flags the contexts met more than once: others have shown no gain."""
        return self.per_context(self.seen > 1) > 0


def _levels(
    block: Block, told: pa.Table, tokens: int, distinct: int, options: TreeOptions
) -> tuple[np.ndarray, np.ndarray, list[_Level]]:
    """How often every word of the block was learned, its plain probability, and the levels of the tree."""
    levels, weight = [], options.weight
    for size, (ends, different, which) in enumerate(block.runs(options.depth + 1)):
        count = np.zeros(len(block.training), np.int64)
        count[ends] = _sums(told, size + 1, np.int64)[which]
        if not size:
            known = count
            base = chance = (count + 1) / (tokens + distinct + 1)
            apart = np.maximum(count, 1) / max(tokens + distinct, 1)
        else:
            seen, here = shorter_count[ends - 1], count[ends]
            longer = (here + weight * chance[ends]) / (seen + weight)
            longer_apart = (np.maximum(here - 1, 0) + weight * apart[ends]) / (np.maximum(seen - 1, 0) + weight)
            gain = np.where(block.training[ends], np.log(longer_apart / apart[ends]), 0)
            levels.append(_Level(ends, contexts, number[ends - 1], seen, longer, gain))
            chance, apart = chance.copy(), apart.copy()
            chance[ends], apart[ends] = longer, longer_apart
        shorter_count, contexts, number = count, different, np.zeros_like(count)
        number[ends] = which
    return known, base, levels


def score_texts(
    docs: DataFrame, id_column: str, text_column: str, held_out: Column, options: TreeOptions = TreeOptions()
) -> DataFrame:
    """The log10 probability of every text under a suffix tree learned from those not held out.

    Returns the id (as text), ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one word frequencies alone) and ``score``.  Words are
    separated by ASCII white space, A-Z count as a-z, and each text closes with an end token, so
    null and empty texts consist of that token.  Rows with a repeated or null id are scored one
    by one.  Where nothing is learned, every word is equally likely.  A null ``held_out`` counts
    as false.  Words are told apart by 64-bit hashes and runs of words by 48 bits, so among a
    trillion different runs about one in 300 shares its count with another.
    """
    spark = docs.sparkSession

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, size = [], 0
        for batch in in_parts(batches):
            for name, text, training in zip(*(batch.column(i).to_pylist() for i in range(3))):
                words = np.append(word_hashes((text or b"").lower(), WHITE_SPACE), _END)
                if texts and size + len(words) > options.block_words:
                    yield _to_block(texts)
                    texts, size = [], 0
                texts.append((name, training, words))
                size += len(words)
        if texts:
            yield _to_block(texts)

    rows = docs.select(
        F.col(id_column).cast("string"), F.col(text_column).cast("binary"), (~F.coalesce(held_out, F.lit(False))).alias("training")
    )
    blocks = written(rows.mapInArrow(to_blocks, _BLOCK).withColumn("block", F.monotonically_increasing_id()), "blocks", "zstd")
    texts = blocks.select(F.inline(F.arrays_zip("training", "sizes")))
    size = texts.agg(F.sum("sizes").alias("all"), F.sum(F.when(F.col("training"), F.col("sizes"))).alias("learned")).first()
    tokens, parts = size.learned or 0, -(-(size.all or 1) // options.block_words)

    def ask_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, 1):
            number, block = _block(batch)
            for size, (ends, different, which) in enumerate(block.runs(options.depth + 1)):
                count = np.bincount(which, weights=block.training[ends], minlength=len(different)).astype(np.int32)
                yield _asked_batch(list(_asked(number, size + 1, different, count, parts)))

    counts = written(_summed(blocks.mapInArrow(ask_counts, _ASKED), np.int32, lambda sums: sums.astype(np.int64)), "run-counts", "zstd")
    vocabulary = counts.where("run = 1").groupBy("part").agg(F.first("distinct").alias("n")).agg(F.sum("n")).first()[0] or 0

    def ask_gains(left: pa.Table, right: pa.Table) -> pa.Table:
        number, block = _block(left)
        asked = []
        for size, level in enumerate(_levels(block, right, tokens, vocabulary, options)[2]):
            gain, repeated = level.per_context(level.gain), level.repeated
            asked += _asked(number, size + 1, level.contexts[repeated], _coarse(gain[repeated]), parts)
        return pa.Table.from_batches([_asked_batch(asked)])

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        _, block = _block(left)
        contexts, counted = right.filter(right["context"]), right.filter(pc.invert(right["context"]))
        known, base, levels = _levels(block, counted, tokens, vocabulary, options)
        best = base.copy()
        for size, level in enumerate(levels):
            retained = level.repeated
            retained[retained] = _sums(contexts, size + 1, np.bool_)
            held = retained[level.context]
            best[level.words[held]] = level.chance[held]
        return pa.table({
            "id": pa.array(block.ids, pa.string()),
            "n_tokens": block.sizes,
            "n_known": np.add.reduceat((known > 0).astype(np.int64), block.starts),
            "train_tokens": np.full(len(block.ids), tokens, np.int64),
            "base_score": np.add.reduceat(np.log10(base), block.starts),
            "score": np.add.reduceat(np.log10(best), block.starts),
        })

    by_block = blocks.groupBy("block")
    asked = by_block.cogroup(counts.groupBy("block")).applyInArrow(ask_gains, _ASKED)
    retained = written(_summed(asked, np.float32, lambda sums: sums >= options.least_gain), "contexts", "zstd")
    told = counts.withColumn("context", F.lit(False)).union(retained.withColumn("context", F.lit(True)))
    return by_block.cogroup(told.groupBy("block")).applyInArrow(
        score, "id string, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
