"""Filters, sorts, pages and leaderboards.

Ranking a whole table by one order must not pull every row into one task (a window
without ``partitionBy``).  :func:`global_rank` ranks with a range-partitioned sort: each
task numbers its own sorted slice, and a table of one count per partition (bounded by
the partition count) turns local numbers into global ones.  Bounded reads (a page near
the top) instead use ``orderBy().limit()``, which Spark runs as a per-task top-k.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contentlens.config import AS_OF, DEFAULT_PAGE_SIZE, SERVING_TTL_HOURS
from contentlens.functions.dates import ts_lit

# Pages whose last position is at most this deep are served by a per-task top-k.
TOP_K_LIMIT = 10_000


def checked_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` hinted for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The rows are cached first so the count and the join that follows share one
    computation (a lost executor only recomputes its cached blocks from lineage).
    """
    cached = df.cache()
    return F.broadcast(cached) if cached.count() <= max_rows else cached


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def global_rank(df: DataFrame, order: list[Column], name: str = "global_rank", partitions: int | None = None) -> DataFrame:
    """Add a 1-based position in ``order``, which must be a total order (end in a unique key).

    The sorted, numbered slices are checkpointed (to ``spark.checkpoint.dir``) so the
    counting pass and the numbering pass see identical partitions.
    """
    from contentlens.session import state_root

    state_root(df.sparkSession)
    n = partitions or _partitions(df)
    sorted_ = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    numbered = sorted_.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    ).checkpoint(eager=True)
    counts = numbered.groupBy("_pid").agg(F.count("*").alias("_n"))
    # One row per partition: a bounded table, safe to order in one task and broadcast.
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (
        numbered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + local + 1)
        .drop("_pid", "_mid", "_offset")
    )


def rank_within(df: DataFrame, group: str, order: list[Column], name: str = "rank") -> DataFrame:
    """Position within each ``group`` (1-based) for groups of any size, using :func:`global_rank`.

    ``order`` must not include ``group``; it is prepended.
    """
    ranked = global_rank(df, [F.col(group).asc_nulls_first()] + order, name="_g")
    starts = ranked.groupBy(group).agg(F.min("_g").alias("_start"))
    return ranked.join(starts, ranked[group].eqNullSafe(starts[group])).select(
        ranked["*"], (F.col("_g") - F.col("_start") + 1).alias(name)
    ).drop("_g")


def with_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row (broadcast of a single row)."""
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one"
    ).drop("_one")


def paginate(
    df: DataFrame, order: list[Column], page: int = 1, page_size: int = DEFAULT_PAGE_SIZE, position: str = "position"
) -> DataFrame:
    """Rows at 1-based positions (page-1)*size+1 .. page*size of ``order``, numbered."""
    first = (page - 1) * page_size + 1
    last = page * page_size
    if last <= TOP_K_LIMIT:
        top = df.orderBy(*order).limit(last)
        numbered = top.select("*", F.row_number().over(Window.orderBy(*order)).cast("bigint").alias(position))
    else:
        numbered = global_rank(df, order, name=position)
    return numbered.where((F.col(position) >= first) & (F.col(position) <= last))


def score_bounds(score: Column, min_score: float | None, max_score: float | None) -> Column:
    """Inclusive bounds; a null bound is open; a null score fails any bound."""
    cond = F.lit(True)
    if min_score is not None:
        cond = cond & F.coalesce(score >= F.lit(min_score), F.lit(False))
    if max_score is not None:
        cond = cond & F.coalesce(score <= F.lit(max_score), F.lit(False))
    return cond


def filter_content(
    catalog: DataFrame, content_type: str | None = None, min_score: float | None = None, max_score: float | None = None
) -> DataFrame:
    """Rows of an optional type within optional inclusive score bounds."""
    cond = score_bounds(F.col("score"), min_score, max_score)
    if content_type is not None:
        cond = cond & (F.col("type") == content_type)
    return catalog.where(cond).select("id", "type", "title", "score", "published_at")


SORTS = ("Score", "Date", "Relevance")


def catalog_order(sort: str = "Score") -> list[Column]:
    """Result order of a blank-keyword listing; Relevance is constant there, so it sorts as Score."""
    if sort == "Date":
        return [F.col("published_at").desc_nulls_last(), F.col("score").desc_nulls_last(), F.col("id").asc()]
    return [F.col("score").desc_nulls_last(), F.col("published_at").desc_nulls_last(), F.col("id").asc()]


RESULT_COLUMNS = ["id", "title", "type", "score", "published_at", "categories", "source_provider"]


def browse(
    catalog: DataFrame,
    content_type: str | None = None,
    sort: str = "Score",
    min_score: float | None = None,
    max_score: float | None = None,
    page: int = 1,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """A page of all content (or one type), filtered by score bounds, with the filtered total."""
    cond = score_bounds(F.col("score"), min_score, max_score)
    if content_type is not None:
        cond = cond & (F.col("type") == content_type)
    rows = catalog.where(cond).select(*RESULT_COLUMNS)
    total = rows.agg(F.count("*").cast("bigint").alias("total"))
    page_rows = paginate(rows, catalog_order(sort), page, page_size)
    return with_scalar(page_rows, total).select("position", *RESULT_COLUMNS, "total")


def live_serving_rows(serving: DataFrame, as_of: dt.datetime | str = AS_OF, ttl_hours: float = SERVING_TTL_HOURS) -> DataFrame:
    """Serving rows refreshed within ``ttl_hours`` before ``as_of``."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    cutoff = as_of - dt.timedelta(hours=ttl_hours)
    return serving.where(F.col("refreshed_at") > ts_lit(cutoff))


def _rankable(serving: DataFrame, as_of) -> DataFrame:
    return live_serving_rows(serving, as_of).where(F.col("score").isNotNull() & ~F.isnan(F.col("score")))


def build_leaderboards(serving: DataFrame, as_of: dt.datetime | str = AS_OF) -> DataFrame:
    """Every live row ranked on board 'all' and on the board of its type (score desc, id desc)."""
    rows = _rankable(serving, as_of).select(
        F.explode(F.array(F.lit("all"), F.col("type"))).alias("board"), "id", "score"
    )
    ranked = rank_within(rows, "board", [F.col("score").desc(), F.col("id").desc()], name="rank")
    return ranked.select("board", F.col("rank").cast("bigint"), "id", "score")


def top_by_score(
    serving: DataFrame,
    board: str = "all",
    min_score: float | None = None,
    max_score: float | None = None,
    page: int = 1,
    page_size: int = DEFAULT_PAGE_SIZE,
    as_of: dt.datetime | str = AS_OF,
) -> DataFrame:
    """One leaderboard page within inclusive bounds, with details and the filtered total."""
    rows = _rankable(serving, as_of)
    if board != "all":
        rows = rows.where(F.col("type") == board)
    rows = rows.where(score_bounds(F.col("score"), min_score, max_score)).select(*RESULT_COLUMNS)
    total = rows.agg(F.count("*").cast("bigint").alias("total"))
    page_rows = paginate(rows, [F.col("score").desc(), F.col("id").desc()], page, page_size)
    return with_scalar(page_rows, total).select("position", *RESULT_COLUMNS, "total")


def expire_serving_rows(serving: DataFrame, as_of: dt.datetime | str = AS_OF, ttl_hours: float = SERVING_TTL_HOURS) -> DataFrame:
    """Retention: keep rows refreshed after ``as_of - ttl`` (a row exactly ttl old is dropped)."""
    return live_serving_rows(serving, as_of, ttl_hours).select(
        "id", "title", "type", "score", "published_at", "categories", "source_provider", "refreshed_at"
    )


def page_info(total: Column, page: Column, page_size: Column) -> dict[str, Column]:
    """Pagination metadata from an exact hit count."""
    pages = F.when(page_size > 0, F.ceil(total / page_size)).otherwise(F.lit(0)).cast("bigint")
    return {
        "total": total.cast("bigint"),
        "total_pages": pages,
        "has_previous": page > 1,
        "has_next": page < pages,
        "first_index": F.when(total == 0, F.lit(0)).otherwise((page - 1) * page_size + 1).cast("bigint"),
        "last_index": F.least((page * page_size).cast("bigint"), total.cast("bigint")),
    }
