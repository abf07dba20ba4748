"""Duration codecs as column expressions (whole seconds as bigint)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Provider feeds: exactly two integers "M:S"; either part may exceed 59.
MINUTES_SECONDS = r"^(\d+):(\d+)$"
# Stored catalog metrics: "hh:mm:ss" or "d.hh:mm:ss".
CLOCK = r"^(?:(\d+)\.)?(\d+):(\d+):(\d+)$"
# Canonical envelopes: ISO 8601 "PnDTnHnMnS"; a fraction of a second is dropped.
ISO_8601 = r"^P(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)(?:[.,]\d+)?S)?)?$"


def _group(c: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(c, pattern, idx)


def _part(c: Column, pattern: str, idx: int) -> Column:
    return F.coalesce(F.nullif(_group(c, pattern, idx), F.lit("")).try_cast("bigint"), F.lit(0).cast("bigint"))


def minutes_seconds(c: Column) -> Column:
    """'M:S' -> 60*M + S; null when the text is not exactly two integers."""
    ok = c.rlike(MINUTES_SECONDS)
    return F.when(ok, _part(c, MINUTES_SECONDS, 1) * 60 + _part(c, MINUTES_SECONDS, 2))


def clock_seconds(c: Column) -> Column:
    """'[d.]hh:mm:ss' -> seconds; null when unparsable."""
    ok = c.rlike(CLOCK) & (_part(c, CLOCK, 3) < 60) & (_part(c, CLOCK, 4) < 60)
    return F.when(
        ok,
        _part(c, CLOCK, 1) * 86400 + _part(c, CLOCK, 2) * 3600 + _part(c, CLOCK, 3) * 60 + _part(c, CLOCK, 4),
    )


def iso_seconds(c: Column) -> Column:
    """ISO 8601 duration -> seconds; blank text is 0, other text null."""
    ok = c.rlike(ISO_8601) & (c != "P") & ~c.endswith("T")
    secs = (
        _part(c, ISO_8601, 1) * 86400
        + _part(c, ISO_8601, 2) * 3600
        + _part(c, ISO_8601, 3) * 60
        + _part(c, ISO_8601, 4)
    )
    return F.when(F.trim(c) == "", F.lit(0).cast("bigint")).when(ok, secs)


def to_iso(seconds: Column) -> Column:
    """Seconds -> ISO 8601 text such as PT22M45S, P1DT2H or PT0S."""
    d = F.floor(seconds / 86400)
    h = F.floor((seconds % 86400) / 3600)
    m = F.floor((seconds % 3600) / 60)
    s = seconds % 60
    day = F.when(d > 0, F.concat(d.cast("string"), F.lit("D"))).otherwise(F.lit(""))
    time = F.concat(
        F.when(h > 0, F.concat(h.cast("string"), F.lit("H"))).otherwise(F.lit("")),
        F.when(m > 0, F.concat(m.cast("string"), F.lit("M"))).otherwise(F.lit("")),
        F.when(s > 0, F.concat(s.cast("string"), F.lit("S"))).otherwise(F.lit("")),
    )
    return F.when(seconds.isNull(), F.lit(None).cast("string")).when(
        seconds == 0, F.lit("PT0S")
    ).otherwise(F.concat(F.lit("P"), day, F.when(time != "", F.concat(F.lit("T"), time)).otherwise(F.lit(""))))


def to_clock(seconds: Column) -> Column:
    """Seconds -> 'hh:mm:ss' ('d.hh:mm:ss' from one day on), the stored catalog form."""
    d = F.floor(seconds / 86400)
    hms = F.format_string(
        "%02d:%02d:%02d", F.floor((seconds % 86400) / 3600), F.floor((seconds % 3600) / 60), seconds % 60
    )
    return F.when(d > 0, F.concat(d.cast("string"), F.lit("."), hms)).otherwise(hms)
