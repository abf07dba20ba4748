"""Cutting lineage through shared storage, and running totals that never sort a table in one task."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contentlens.session import run_folder

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_released(spark: SparkSession):
    """Shuffle files of a job whose result is written are not needed once it ends."""
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)


def written(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    A lost executor then costs only the tasks it was running, and later steps start
    from files instead of recomputing everything before them.
    """
    spark = df.sparkSession
    path = run_folder(spark, f"llm-{name}")
    with _shuffles_released(spark):
        df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task holds the results for few long texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def running_totals(df: DataFrame, order: list[Column], values: dict[str, Column], name: str) -> DataFrame:
    """Add a column for each entry of ``values``: its sum over all rows before this one in ``order``.

    Rows are range-partitioned and written; only one row of sums per partition is
    combined globally, so no task sees more than its own range.  Values are not null.
    """
    part = "__part"
    ranged = written(
        df.repartitionByRange(*order).withColumns({f"__{k}": v for k, v in values.items()})
        .withColumn(part, F.spark_partition_id()),
        name,
    )
    sums = ranged.groupBy(part).agg(*(F.sum(f"__{k}").alias(f"__sum_{k}") for k in values))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(part, *(F.coalesce(F.sum(f"__sum_{k}").over(earlier), F.lit(0)).alias(f"__start_{k}") for k in values))
    inside = Window.partitionBy(part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumns({f"__inside_{k}": F.coalesce(F.sum(f"__{k}").over(inside), F.lit(0)) for k in values})
        .join(F.broadcast(starts), part)  # one row per partition
        .select(*df.columns, *((F.col(f"__start_{k}") + F.col(f"__inside_{k}")).alias(k) for k in values))
    )
