"""Reading the stored catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentlens.functions.metrics import METRIC_COLUMNS, decode_stored_metrics, parse_stored_metrics

CATALOG_COLUMNS = [
    "id", "type", "title", "published_at", "categories", "source_provider", *METRIC_COLUMNS,
    "score", "content_hash", "version", "created_at", "updated_at",
]


def read_catalog(catalog: DataFrame) -> DataFrame:
    """Catalog rows with the stored metrics text decoded into six typed columns.

    A missing key, a key in other letter case, null, or a non-numeric value reads 0 for
    that metric alone; unreadable text gives zeros.  Already-decoded input passes through.
    """
    if "metrics" not in catalog.columns:
        return catalog.select(*CATALOG_COLUMNS)
    rows, parsed = parse_stored_metrics(catalog)
    metrics = decode_stored_metrics(F.col("metrics"), F.col("type"), parsed)
    return rows.select(
        "id", "type", "title", "published_at", "categories", "source_provider",
        *[metrics[c].alias(c) for c in METRIC_COLUMNS],
        "score", "content_hash", "version", "created_at", "updated_at",
    )
