"""contentlens: a PySpark engine for ingesting, tracking, ranking and searching a content catalog.

Every job is a DataFrame transformation (or a Structured Streaming query) over the
catalog, its feeds, its audit log and its event streams.  See README.md for the map of
modules and how to run them.
"""

from contentlens.config import AS_OF, DEFAULT_BATCH_ID

__all__ = ["AS_OF", "DEFAULT_BATCH_ID"]
