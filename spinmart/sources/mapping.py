"""Mappings from staging columns to their source paths in a JSON record."""

import json
import logging
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spinmart import filesystem
from spinmart.schemas import EVENT_COLUMNS, Columns

_log = logging.getLogger(__name__)

# A top-level key, or the keys and array indices that lead to a nested value.
Path = str | tuple[str | int, ...]
# Unmapped columns are loaded as null.
KeyMapping = Mapping[str, Path]

# Supported path segment syntax: .key, ['key'] and [0].
_PATH_SEGMENT_PATTERN = re.compile(
    r"\.(?P<dotted>[^.\[\]]+)|\['(?P<quoted>[^']*)'\]|\[(?P<position>[0-9]{1,9})\]"
)


def get_path_segments(path: Path) -> tuple[str | int, ...]:
    """Return the segments of a path. The first is always an object key."""
    return (path,) if isinstance(path, str) else path


def map_by_name(columns: Columns) -> KeyMapping:
    """Map each column to the JSON key with exactly the same name."""
    return {name: name for name in columns}


def map_by_paths(
    paths: Sequence[str | None], columns: Columns = EVENT_COLUMNS
) -> KeyMapping:
    """Map columns by position to JSON paths such as ``$.ts`` or ``$.client['flags'][0]``.

    Columns with a missing or invalid path are loaded as null.
    """
    parsed_paths = (
        (name, _parse_json_path(path or "")) for name, path in zip(columns, paths)
    )
    mapping = {name: path for name, path in parsed_paths if path is not None}
    unmapped = [name for name in columns if name not in mapping]
    if unmapped:
        _log.warning(
            "these columns have no readable path and stay null: %s", ", ".join(unmapped)
        )
    return mapping


def from_table(paths: DataFrame, columns: Columns = EVENT_COLUMNS) -> KeyMapping:
    """Load a mapping from rows of ``ordinal`` (unique, 1-based) and ``json_path``."""
    in_range = paths.filter(col("ordinal").between(1, len(columns)))
    paths_by_ordinal = dict(in_range.select("ordinal", "json_path").collect())
    return map_by_paths(
        [paths_by_ordinal.get(index + 1) for index in range(len(columns))], columns
    )


def from_file(
    spark: SparkSession, path: str, columns: Columns = EVENT_COLUMNS
) -> KeyMapping:
    """Load a mapping from a file like ``{"jsonpaths": ["$.artist", "$['auth']", ...]}``."""
    return map_by_paths(
        json.loads(filesystem.read_text(spark, path))["jsonpaths"], columns
    )


def _parse_json_path(json_path: str) -> Path | None:
    matches = list(_PATH_SEGMENT_PATTERN.finditer(json_path))
    if (
        not matches
        or matches[0]["position"]
        or json_path != "$" + "".join(match[0] for match in matches)
    ):
        return None
    segments = tuple(
        (int if match["position"] else str)(match[match.lastgroup]) for match in matches
    )
    return segments if len(segments) > 1 else segments[0]
