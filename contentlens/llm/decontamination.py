"""Finding and removing passages of test items in training documents."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentlens.llm.automaton import SuffixAutomaton, words
from contentlens.llm.storage import written

#: Consecutive item words that count as a leak.
WINDOW = 10
#: Item words in one automaton; more items are searched in several passes.
AUTOMATON_WORDS = 200_000

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_PIECES = "item string, piece array<binary>"
_FOUND = "n_words long, spans array<struct<first:long,end:long>>, items array<string>"


def _item_pieces(items: DataFrame, window: int) -> DataFrame:
    """Items as word lists; a very long one is cut into pieces that overlap so that no window is lost."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"item": pa.string(), "piece": pa.list_(pa.binary())})
        for batch in batches:
            for name, text in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                found, step = words(text), AUTOMATON_WORDS // 4
                last = max(len(found) - window + 1, 1)
                yield pa.RecordBatch.from_pylist(
                    [{"item": name, "piece": found[i : i + step + window - 1]} for i in range(0, last, step)], schema
                )

    known = items.where("item_id is not null and text is not null")
    return known.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).mapInArrow(cut, _PIECES)


def _search(docs: DataFrame, items: list[tuple[str, list[bytes]]], window: int) -> DataFrame:
    """Add what one automaton finds to what earlier passes found; each task builds it anew from its few words."""
    shared = docs.sparkSession.sparkContext.broadcast(items)
    row_type = pa.list_(pa.struct({"first": pa.int64(), "end": pa.int64()}))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches = SuffixAutomaton(shared.value, window).matches
        for batch in batches:
            counts, spans, names = [], [], []
            earlier = zip(batch.column("spans"), batch.column("items"))
            for data, (old_spans, old_names) in zip(batch.column("data"), earlier):
                text = words(data.as_py() or b"")
                stretches, found = matches(text)
                counts.append(len(text))
                spans.append((old_spans.as_py() or []) + [{"first": a, "end": b} for a, b in stretches])
                names.append(sorted(found.union(old_names.as_py() or [])))
            yield pa.record_batch({
                "doc": batch.column("doc"),
                "data": batch.column("data"),
                "n_words": pa.array(counts, pa.int64()),
                "spans": pa.array(spans, row_type),
                "items": pa.array(names, pa.list_(pa.string())),
            })

    kinds = dict(docs.dtypes)
    return docs.mapInArrow(search, f"doc {kinds['doc']}, data binary, {_FOUND}")


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """Search every whole document for runs of ``window`` consecutive item words.

    An item of fewer words, but not none, matches as a whole.  Returns ``doc``, the
    unchanged row as a struct; ``data``, its text as UTF-8; ``n_words``; ``spans``, the
    matched stretches as word positions [first, end), which may overlap; and ``items``,
    the ids of the matched items as strings.  Null and empty texts have no words.  Items
    without id or text are ignored; repeated items count once.
    """
    pieces = written(_item_pieces(items, window), "item-pieces")
    total = pieces.agg(F.sum(F.size("piece"))).first()[0] or 0
    passes = 1 if total <= AUTOMATON_WORDS else -(-2 * total // AUTOMATON_WORDS)
    found = docs.select(
        F.struct("*").alias("doc"), F.col(text).cast("binary").alias("data"), F.lit(0).cast("long").alias("n_words"),
        F.lit(None).cast("array<struct<first:long,end:long>>").alias("spans"),
        F.lit(None).cast("array<string>").alias("items"),
    )
    for i in range(passes):
        if i:
            found = written(found, "leaks")
        share = pieces.where(F.pmod(F.xxhash64("item", "piece"), F.lit(passes)) == i)
        found = _search(found, [(r.item, [bytes(w) for w in r.piece]) for r in share.collect()], window)
    return found


def covered_words(spans: Column) -> Column:
    """Number of words inside any of the spans."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("end"))

    def add(total: Column, span: Column) -> Column:
        fresh = span["end"] - F.greatest(span["first"], total["end"])
        return F.struct(
            (total["words"] + F.greatest(fresh, F.lit(0))).alias("words"), F.greatest(total["end"], span["end"]).alias("end")
        )

    return F.aggregate(F.array_sort(spans), start, add, lambda total: total["words"])


def _cut(data: bytes, spans: list[dict]) -> bytes:
    """``data`` without the words of ``spans`` and what stands between them."""
    places = [(m.start(), m.end()) for m in _WORD.finditer(data)]
    kept, at = [], 0
    for span in sorted(spans, key=lambda s: s["first"]):
        start, end = places[span["first"]][0], places[span["end"] - 1][1]
        if start > at:
            kept.append(data[at:start])
        at = max(at, end)
    return b"".join([*kept, data[at:]])


def remove_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW, max_coverage: float = 0.5) -> DataFrame:
    """Cut leaked passages out of ``docs`` and drop documents that consist mostly of them.

    A document goes when more than ``max_coverage`` of its words lie in matched stretches.
    Other rows keep their columns; ``n_chars``, where there is one, follows the new text.
    """
    found = find_leaks(docs, items, window=window)
    kept = found.where(covered_words(F.col("spans")) <= max_coverage * F.col("n_words"))
    kinds = dict(kept.dtypes)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column("spans").to_pylist()
            texts = [_cut(x.as_py(), s).decode() if s else None for x, s in zip(batch.column("data"), spans)]
            yield pa.record_batch({"doc": batch.column("doc"), "cut": pa.array(texts, pa.string())})

    cleaned = kept.mapInArrow(clean, f"doc {kinds['doc']}, cut string").select(
        *(F.col("doc").getField(c).alias(c) for c in docs.columns), F.col("cut").alias("__cut")
    )
    changed = {"text": F.coalesce("__cut", "text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("__cut").isNull(), F.col("n_chars")).otherwise(F.length("__cut").cast("long"))
    return cleaned.withColumns(changed).select(docs.columns)
