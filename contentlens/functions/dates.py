"""Date parsing and age arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 date or date-time; a missing zone means UTC.  Spark alone would also accept
# forms such as a bare year, so the text is checked first.
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?$"

MICROS_PER_DAY = 86_400_000_000


def parse_iso(c: Column) -> Column:
    """ISO 8601 text -> timestamp, null when the text is anything else."""
    return F.when(F.trim(c).rlike(ISO_DATE_TIME), F.trim(c).try_cast("timestamp"))


def ts_lit(value: dt.datetime | str) -> Column:
    """A timestamp literal from a datetime (naive means UTC) or ISO text."""
    if isinstance(value, str):
        return F.lit(value).cast("timestamp")
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def age_micros(ts: Column, as_of: dt.datetime | str) -> Column:
    """Microseconds from ``ts`` to ``as_of`` (negative for future times)."""
    return F.unix_micros(ts_lit(as_of)) - F.unix_micros(ts)


def age_days(ts: Column, as_of: dt.datetime | str) -> Column:
    """Fractional age in days, to the microsecond."""
    return age_micros(ts, as_of) / F.lit(float(MICROS_PER_DAY))


def iso_text(ts: Column) -> Column:
    """Timestamp -> ISO 8601 text in UTC with microseconds."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
