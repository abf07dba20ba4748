"""Token files: a corpus as Huffman-coded token ids in document order, and the reader for them.

A token folder holds two Parquet tables.  ``code`` gives the code length of every id.
``blocks`` gives independent blocks of consecutive documents: ``start`` (ids before the
block), ``doc_ids``, ``doc_sizes``, the coded ``data`` and its ``checkpoints``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contentlens.llm.encoding import WordEncoder, to_bytes
from contentlens.llm.huffman import Decoder, Encoder, code_lengths
from contentlens.llm.storage import in_parts, written
from contentlens.session import run_folder

#: A block closes once it holds this many ids; a longer document is a block of its own.
BLOCK_IDS = 1 << 18

_ORDERED = "doc_id long, part int, before long, size long, ids binary"
_BLOCKS = "start long, doc_ids array<long>, doc_sizes array<long>, data binary, checkpoints binary"
_BLOCK_ARROW = pa.schema({
    "start": pa.int64(), "doc_ids": pa.list_(pa.int64()), "doc_sizes": pa.list_(pa.int64()),
    "data": pa.binary(), "checkpoints": pa.binary(),
})


def _encode_in_order(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Token ids of every document, written in ascending doc_id order; ``before`` counts ids in the same part."""

    # Python workers keep a broadcast value between tasks, and in it the encoder with the words that it knows.
    kept = docs.sparkSession.sparkContext.broadcast({})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in kept.value:
            kept.value["encoder"] = WordEncoder(tokenizer)
        encoder, end = kept.value["encoder"], to_bytes([end_id])
        part, before = TaskContext.get().partitionId(), 0
        for batch in in_parts(batches):
            ids = [encoder(data.as_py() or b"") + end for data in batch.column(1)]
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            ends = before + np.cumsum(sizes)
            before = int(ends[-1]) if len(ends) else before
            yield pa.record_batch({
                "doc_id": batch.column(0),
                "part": pa.array(np.full(len(ids), part, np.int32)),
                "before": pa.array(ends - sizes),
                "size": pa.array(sizes),
                "ids": pa.array(ids, pa.binary()),
            })

    keys = [F.col("doc_id"), F.xxhash64("text")]
    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    ordered = ordered.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return written(ordered.mapInArrow(encode, _ORDERED), "token-ids", compression="zstd")


def _count_ids(encoded: DataFrame) -> DataFrame:
    """How often each id occurs: ``id``, ``times``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in in_parts(batches):
            found = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4"), minlength=len(total))
            found[: len(total)] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.record_batch({"id": pa.array(used, pa.int64()), "times": pa.array(total[used], pa.int64())})

    return encoded.select("ids").mapInArrow(count, "id long, times long").groupBy("id").agg(F.sum("times").alias("times"))


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, path: str | None = None) -> str:
    """Encode every whole text of ``docs`` (doc_id, text) and write a token folder; returns its path.

    ``end_id`` closes every document, so null and empty texts hold just that id.
    Documents lie in ascending doc_id order, null ids first, equal ids by a hash of the
    text.  An empty table writes a folder without blocks.  Only the code, which is bounded
    by the vocabulary, passes through the driver.
    """
    spark = docs.sparkSession
    path = path or run_folder(spark, "llm-token-files")
    encoded = _encode_in_order(docs, tokenizer, end_id)
    counts = _count_ids(encoded).toPandas()  # at most one row per vocabulary entry
    times = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 0, np.int64)
    times[counts["id"]] = counts["times"]
    lengths = code_lengths(times)
    used = np.flatnonzero(lengths)
    code = pa.table({"id": pa.array(used, pa.int64()), "bits": pa.array(lengths[used].astype(np.int32))})
    spark.createDataFrame(code).coalesce(1).write.parquet(f"{path}/code")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        held: list[tuple] = []

        def block() -> pa.RecordBatch:
            data, checkpoints = encoder(np.frombuffer(b"".join(x[2] for x in held), "<u4"))
            row = {
                "start": held[0][3], "doc_ids": [x[0] for x in held], "doc_sizes": [x[1] for x in held],
                "data": data, "checkpoints": checkpoints,
            }
            held.clear()
            return pa.RecordBatch.from_pylist([row], _BLOCK_ARROW)

        kept, expected = 0, None
        for batch in in_parts(batches):
            for doc_id, size, ids, start in zip(*(column.to_pylist() for column in batch.columns)):
                if held and (kept >= BLOCK_IDS or start != expected):
                    yield block()
                    kept = 0
                held.append((doc_id, size, ids, start))
                kept, expected = kept + size, start + size
        if held:
            yield block()

    shared = spark.sparkContext.broadcast(lengths)
    parts = encoded.groupBy("part").agg(F.sum("size").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("part_start"))
    located = encoded.join(F.broadcast(parts), "part")  # one row per partition
    located.select("doc_id", "size", "ids", (F.col("part_start") + F.col("before")).alias("start")).mapInArrow(
        pack, _BLOCKS
    ).write.parquet(f"{path}/blocks")
    return path


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token folder: doc_id, start, n_tokens, ids (little-endian unsigned 32-bit integers)."""
    code = spark.read.parquet(f"{path}/code").toPandas()  # at most one row per vocabulary entry
    lengths = np.zeros(int(code["id"].max()) + 1 if len(code) else 0, np.uint8)
    lengths[code["id"]] = code["bits"]
    shared = spark.sparkContext.broadcast(lengths)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(shared.value)
        for batch in batches:
            for i in range(batch.num_rows):
                start, doc_ids, sizes, data, checkpoints = (column[i] for column in batch.columns)
                sizes = np.array(sizes.as_py(), np.int64)
                ends = np.cumsum(sizes)
                ids = decoder(data.as_py(), checkpoints.as_py(), int(ends[-1])).astype("<u4").tobytes()
                yield pa.record_batch({
                    "doc_id": doc_ids.values,
                    "start": pa.array(start.as_py() + ends - sizes),
                    "n_tokens": pa.array(sizes),
                    "ids": pa.array((ids[4 * (e - s) : 4 * e] for s, e in zip(sizes, ends)), pa.binary()),
                })

    schema = "doc_id long, start long, n_tokens long, ids binary"
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    return blocks.mapInArrow(unpack, schema)
