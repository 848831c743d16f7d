"""Preserve the original text of JSON literals when Spark parses them as strings.

The parser converts fractional numbers through a double, and returns the same text for an object
and a string containing that object. Before parsing, each affected value is rewritten as a string
prefixed with a marker. The marker includes the record's checksum to avoid accidental collisions
with the record's content.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, regexp_replace, xxhash64

MARKER_COLUMN = "_mark"

_REST_OF_STRING = r'(?:[^"\\]++|\\.)*+'
_LOSSY_NUMBER = r"-0|-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?"
_CONTAINER_LIKE_STRING = r"(?=[{\[]|\\u00[57][bB])" + _REST_OF_STRING
_VALUE_TEMPLATE = r'(?:({capture}{number})|"({capture}{string})")(?=\s*+[,}}\]])'


def _build_literal_pattern() -> str:
    """Build a regex that scans token by token from the previous match to the next value to mark."""
    lookahead_pattern, capture_pattern = (
        _VALUE_TEMPLATE.format(
            capture=group_prefix, number=_LOSSY_NUMBER, string=_CONTAINER_LIKE_STRING
        )
        for group_prefix in ("?:", "")
    )
    other_token = rf'(?!{lookahead_pattern})(?:"{_REST_OF_STRING}"|[-\d][-+.\deE]*+)'
    return rf'\G((?:[^"\d-]++|{other_token})*+){capture_pattern}'


def choose_marker(body: Column) -> Column:
    """Compute the ``MARKER_COLUMN`` value required to mark and restore literals."""
    return concat(lit("#"), xxhash64(body).cast("string"), lit("#"))


def mark_literals(body: Column) -> Column:
    """Add markers to the JSON text. The result is valid JSON if and only if the input is."""
    replacement = concat(lit('$1"'), col(MARKER_COLUMN), lit('$2$3"'))
    return regexp_replace(body, lit(_build_literal_pattern()), replacement)


def restore_literal_sql(text_sql: str) -> str:
    """Build SQL that restores the original text of a value parsed from marked JSON."""
    unquoted = f"""regexp_replace({text_sql}, '"' || {MARKER_COLUMN} || '([-0-9][^"]*)"', '$1')"""
    has_nested_markers = f"instr({text_sql}, {MARKER_COLUMN}) > 1"
    return f"replace(if({has_nested_markers}, {unquoted}, {text_sql}), {MARKER_COLUMN})"
