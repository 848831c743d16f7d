"""Filesystem-based table discovery for processes without a metastore.

Each table's definition is stored alongside its data. A process only deletes files that it wrote,
so it creates tables in its own generation directory. When it drops or rewrites a table from an
earlier process, it marks that table's directory as retired (a soft delete). Retired directories
are never read again, and an operator can safely remove them.
"""

import re

from pyspark.sql import SparkSession

from spinmart import filesystem

REPLACEMENT_SUFFIX = "__next"

_DEFINITION_GLOB = "_definition*.sql"
_RETIRED_MARKER = "_retired"
_GENERATION_PATTERN = re.compile(r"/generation-(\d+)\Z")


def get_warehouse_root(generation_folder: str) -> str:
    """Return the warehouse root, which is also the first generation's directory."""
    return _GENERATION_PATTERN.sub("", generation_folder)


def get_next_generation_folder(spark: SparkSession, root: str) -> str:
    """Return the generation directory after the last one with a table, or ``root`` if none has one."""
    generations = [
        _parse_generation(folder)
        for folder in _find_folders_containing(spark, root, _DEFINITION_GLOB)
    ]
    return f"{root}/generation-{max(generations) + 1}" if generations else root


def list_active_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """Map active table names to directories, including replacements left by interrupted rewrites."""
    folders = _find_folders_containing(spark, root, _DEFINITION_GLOB) - retired_folders(
        spark, root
    )
    tables: dict[str, str] = {}
    for folder in sorted(
        folders, key=lambda folder: (_parse_generation(folder), folder)
    ):
        name = folder.rpartition("/")[2]
        # A table is dropped only after its replacement is complete, so a lone replacement is valid.
        base_name = name.removesuffix(REPLACEMENT_SUFFIX)
        tables[name if base_name in tables else base_name] = folder
    return tables


def retired_folders(spark: SparkSession, root: str) -> set[str]:
    """Return the directories of dropped or replaced tables that have not been deleted yet."""
    return _find_folders_containing(spark, root, _RETIRED_MARKER)


def retire(spark: SparkSession, folder: str) -> None:
    """Soft-delete a table directory by writing a marker file."""
    filesystem.write_text(spark, f"{folder}/{_RETIRED_MARKER}", "")


def read_definition(spark: SparkSession, folder: str) -> str | None:
    """Return the latest table definition, or None if the directory is not a warehouse table."""
    definition_files = _list_definition_files(spark, folder)
    return (
        filesystem.read_text(spark, definition_files[-1]) if definition_files else None
    )


def write_definition(spark: SparkSession, folder: str, definition: str) -> None:
    """Write a new version of the table definition."""
    version = len(_list_definition_files(spark, folder))
    filesystem.write_text(spark, f"{folder}/_definition{version:05}.sql", definition)


def _list_definition_files(spark: SparkSession, folder: str) -> list[str]:
    return sorted(
        filesystem.glob(spark, f"{filesystem.escape_glob(folder)}/{_DEFINITION_GLOB}")
    )


def _find_folders_containing(
    spark: SparkSession, root: str, file_pattern: str
) -> set[str]:
    pattern = f"{filesystem.escape_glob(root)}/{{*,generation-*/*}}/{file_pattern}"
    return {path.rpartition("/")[0] for path in filesystem.glob(spark, pattern)}


def _parse_generation(table_folder: str) -> int:
    match = _GENERATION_PATTERN.search(table_folder.rpartition("/")[0])
    return int(match[1]) if match else 1
