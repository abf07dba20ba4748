"""Defaults shared by the jobs.

All times are UTC.  Jobs take ``as_of`` explicitly so that a run can be repeated
exactly; these constants are only the defaults.
"""

import datetime as _dt

# Default as-of time ("now") of every job; callers pass their own.
AS_OF = _dt.datetime(2024, 3, 31, 2, 0, 0, tzinfo=_dt.timezone.utc)

# Batch id used when a caller does not name its sync run.
DEFAULT_BATCH_ID = "sync-2024-03-31T02:00:00Z"

# Providers emitted by the two feed mappers (allow-list of the catalog constraint check).
PROVIDERS = ("provider1", "provider2")

# Content types with a scorer.
CONTENT_TYPES = ("video", "article")

# Freshness tiers: (upper bound of age in days, points).  Older than the last bound gives 0.
FRESHNESS_TIERS = ((7, 5), (30, 3), (90, 1))

# Age thresholds (days) at which a row moves to a lower freshness tier.
TIER_DAYS = (7, 30, 90)

# Score-decay bands of the stored-score adjustment job: (start day, end day, adjustment).
DECAY_BANDS = ((7, 9, -2), (30, 32, -2), (90, 92, -1))

# Serving rows expire this many hours after their last refresh.
SERVING_TTL_HOURS = 24

# Search request limits and defaults.
MAX_PAGE = 10000
MAX_PAGE_SIZE = 100
DEFAULT_PAGE_SIZE = 20
MAX_KEYWORD_UNITS = 200

# BM25 parameters.
BM25_K1 = 1.2
BM25_B = 0.75

# Fuzzy expansion: keep this many best expansions per query term and field.
MAX_EXPANSIONS = 50
