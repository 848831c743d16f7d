"""String helpers shared by loaders and reports."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lower,
    regexp_extract,
    regexp_replace,
    substring,
    trim,
    try_validate_utf8,
    when,
)

_MAX_CODE_POINT_BYTES = 4


def sql_literal(text: str) -> str:
    """Quote and escape a string as a Spark SQL literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def is_blank(text: Column) -> Column:
    """True for empty or whitespace-only strings."""
    return ~text.rlike(r"(?U)\S")


def fold(text: Column) -> Column:
    """Normalize a string by lowercasing, trimming and collapsing repeated spaces."""
    collapsed = when(text.contains("  "), regexp_replace(text, " {2,}", " ")).otherwise(
        text
    )
    return lower(trim(collapsed))


def truncate_to_bytes(text: Column, max_bytes: int) -> Column:
    """Truncate a string to at most ``max_bytes`` UTF-8 bytes without splitting a code point."""
    encoded = text.cast("binary")
    prefixes = (
        substring(encoded, 1, max_bytes - i) for i in range(_MAX_CODE_POINT_BYTES)
    )
    return coalesce(*(try_validate_utf8(prefix.cast("string")) for prefix in prefixes))


def parent_folder(path: Column) -> Column:
    """Return the part of a path before its last slash, or an empty string if it has none."""
    return regexp_extract(path, r"(?s)\A(.*)/", 1)


def parse_platform(user_agent: Column) -> Column:
    """Return the platform from a user agent's first parenthesized token, or ``unknown``."""
    platform = trim(regexp_extract(user_agent, r"\A[^(]*\(([^;)]*)[;)]", 1))
    return when(platform != "", platform).otherwise("unknown")
