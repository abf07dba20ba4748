"""Score expressions.

score = base x type weight + freshness + engagement, computed exactly in integer cents
and rounded half-up (away from zero) once to two decimals:

* video:   1.5 x (views/1000 + likes/100) + freshness + 10 x likes/views (0 without views)
* article: reading_time + reactions/50 + freshness + 5 x reactions/reading_time (0 without reading time)

Comments never count.  Freshness comes from the fractional age in days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from contentlens.config import AS_OF, FRESHNESS_TIERS
from contentlens.functions.dates import MICROS_PER_DAY, age_micros

_BIG = "decimal(38,0)"


def freshness(published_at: Column, as_of: dt.datetime | str = AS_OF) -> Column:
    """Freshness points: <= 7 days 5, <= 30 days 3, <= 90 days 1, else 0; future dates 5."""
    age = age_micros(published_at, as_of)
    expr = None
    for days, points in FRESHNESS_TIERS:
        cond = age <= F.lit(days * MICROS_PER_DAY)
        expr = F.when(cond, F.lit(points)) if expr is None else expr.when(cond, F.lit(points))
    return F.when(published_at.isNull(), F.lit(None).cast("int")).otherwise(expr.otherwise(F.lit(0))).cast("int")


def _d(c: Column | int) -> Column:
    c = F.lit(c) if isinstance(c, int) else c
    return F.coalesce(c, F.lit(0)).cast(_BIG)


def _half_up(num: Column, den: Column) -> Column:
    """round(num / den) half away from zero, exactly, for den > 0 (decimal(38,0) in and out)."""
    a = F.abs(num) * 2 + den
    two_den = den * 2
    q = ((a - (a % two_den)) / two_den).cast(_BIG)
    return F.when(num < 0, -q).otherwise(q)


def score_cents(
    content_type: Column,
    published_at: Column,
    views: Column,
    likes: Column,
    reading_time: Column,
    reactions: Column,
    as_of: dt.datetime | str = AS_OF,
    integer_engagement: bool = False,
) -> Column:
    """Score in whole cents as decimal(38,0); null for unknown types or a null date.

    ``integer_engagement`` reproduces the daily video scorer that divides likes by views in
    integers, so engagement is 0 whenever likes < views.
    """
    f = _d(freshness(published_at, as_of))
    v, lk = _d(views), _d(likes)
    rt, re = _d(reading_time), _d(reactions)
    vp = F.greatest(v, F.lit(1).cast(_BIG))
    if integer_engagement:
        video = _half_up((v * 15 + lk * 150 + f * 10000), F.lit(100).cast(_BIG)) + F.when(
            v > 0, F.floor(lk / vp).cast(_BIG) * 1000
        ).otherwise(F.lit(0).cast(_BIG))
    else:
        video = _half_up(
            (v * 15 + lk * 150 + f * 10000) * vp + F.when(v > 0, lk * 100000).otherwise(F.lit(0).cast(_BIG)),
            vp * 100,
        )
    rp = F.greatest(rt, F.lit(1).cast(_BIG))
    article = _half_up(
        (rt * 100 + re * 2 + f * 100) * rp + F.when(rt > 0, re * 500).otherwise(F.lit(0).cast(_BIG)),
        rp,
    )
    return (
        F.when(published_at.isNull(), F.lit(None).cast(_BIG))
        .when(content_type == "video", video)
        .when(content_type == "article", article)
        .otherwise(F.lit(None).cast(_BIG))
    )


def score(
    content_type: Column,
    published_at: Column,
    views: Column,
    likes: Column,
    reading_time: Column,
    reactions: Column,
    as_of: dt.datetime | str = AS_OF,
    integer_engagement: bool = False,
) -> Column:
    """Score as decimal(10,2); null for unknown types, a null date, or above 99,999,999.99."""
    cents = score_cents(content_type, published_at, views, likes, reading_time, reactions, as_of, integer_engagement)
    return (cents / 100).try_cast("decimal(10,2)")


def score_row(as_of: dt.datetime | str = AS_OF, integer_engagement: bool = False) -> Column:
    """``score`` over the standard column names of a catalog-shaped DataFrame."""
    return score(
        F.col("type"),
        F.col("published_at"),
        F.col("views"),
        F.col("likes"),
        F.col("reading_time_minutes"),
        F.col("reactions"),
        as_of,
        integer_engagement,
    )
