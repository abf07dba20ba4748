"""String expressions: blank tests, UTF-16 length, tokenising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def is_blank(c: Column) -> Column:
    """True for null, empty or white-space-only text; Unicode white space counts."""
    return c.isNull() | c.rlike(r"(?U)\A\s*\z")


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units, as .NET string lengths count."""
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")


def tokens(c: Column) -> Column:
    """Lowercased runs of letters and digits, in order, repeats kept; empty array for null."""
    return F.coalesce(F.regexp_extract_all(F.lower(c), F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def is_json(body: Column) -> Column:
    """Whether a text is one valid JSON value and nothing else; an object may repeat keys.

    Put in brackets and followed by a mark, it must read as an array of two values, the last the mark.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    values = F.from_json(F.concat(F.lit("["), F.regexp_replace(body, r"\A\uFEFF", ""), F.lit(',"<end>"]')), "array<string>", strict)
    return F.coalesce((F.size(values) == 2) & (F.get(values, F.lit(1)) == "<end>"), F.lit(False))
