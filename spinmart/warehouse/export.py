"""Export the star schema to CSV files with a manifest, and restore it losslessly.

Files are UTF-8 with a header and RFC 4180 quoting. In string values, ``%``, line breaks and NUL
are percent-encoded. This keeps each row on one line, so large files are splittable, and prevents
any string from colliding with the null marker ``%N``.
"""

import json
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, replace, xxhash64

from spinmart import filesystem
from spinmart.errors import RestoreError
from spinmart.parallel import run_concurrently
from spinmart.schemas import to_ddl
from spinmart.warehouse.model import STAR_TABLES
from spinmart.warehouse.store import Warehouse
from spinmart.warehouse.table import Table

MANIFEST = "manifest.json"

_NULL_MARKER = "%N"
_ESCAPES = {"%": "%25", "\n": "%0A", "\r": "%0D", "\0": "%00"}
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": _NULL_MARKER,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_star(warehouse: Warehouse, folder: str) -> None:
    """Export the five star tables to new subdirectories of ``folder``, then write the manifest."""

    def export_table(table: Table) -> tuple[str, dict]:
        encoded_df = warehouse.read(table).select(
            *(_encode_column(*item) for item in table.columns.items())
        )
        encoded_df.write.options(**_CSV_OPTIONS).csv(f"{folder}/{table.name}")
        files = _list_files(warehouse.spark, folder, table)
        return table.name, {
            "columns": table.columns,
            "files": files,
            **_compute_count_and_checksum(encoded_df),
        }

    manifest = dict(
        run_concurrently(
            warehouse.spark, (partial(export_table, table) for table in STAR_TABLES)
        )
    )
    filesystem.write_text(
        warehouse.spark, f"{folder}/{MANIFEST}", json.dumps(manifest, indent=2)
    )


def restore_star(warehouse: Warehouse, folder: str) -> None:
    """Restore an export into empty star tables, preserving the fact table's surrogate keys.

    If a table's schema, files, row count or checksum do not match the manifest, it stays empty and
    :class:`RestoreError` is raised after the other tables have been restored.
    """
    spark = warehouse.spark
    manifest = json.loads(filesystem.read_text(spark, f"{folder}/{MANIFEST}"))

    def restore_table(table: Table) -> None:
        if not warehouse.create(table) and not warehouse.read(table).isEmpty():
            raise RestoreError(f"table {table.name} is not empty")
        encoded_df = _read_and_verify(
            spark, folder, table, manifest.get(table.name, {})
        )
        warehouse.rewrite(
            table,
            encoded_df.select(
                *(_decode_column(*item) for item in table.columns.items())
            ),
        )

    run_concurrently(spark, (partial(restore_table, table) for table in STAR_TABLES))


def _read_and_verify(
    spark: SparkSession, folder: str, table: Table, expected: dict
) -> DataFrame:
    def check_manifest(**actual) -> None:
        if mismatches := [
            name for name, value in actual.items() if expected.get(name) != value
        ]:
            raise RestoreError(
                f"{table.name} disagrees with the manifest in {' and '.join(mismatches)}"
            )

    check_manifest(columns=table.columns, files=_list_files(spark, folder, table))
    reader = spark.read.options(**_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST")
    path = filesystem.escape_glob(f"{folder}/{table.name}")
    encoded_df = reader.schema(to_ddl(dict.fromkeys(table.columns, "string"))).csv(path)
    try:
        check_manifest(**_compute_count_and_checksum(encoded_df))
    except (PySparkException, Py4JJavaError) as error:
        raise RestoreError(
            f"the files of {table.name} cannot be read as promised"
        ) from error
    return encoded_df


def _list_files(spark: SparkSession, folder: str, table: Table) -> list[str]:
    paths = filesystem.glob(
        spark, filesystem.escape_glob(f"{folder}/{table.name}") + "/[^._]*"
    )
    return sorted(path.rpartition("/")[2] for path in paths)


def _compute_count_and_checksum(encoded_df: DataFrame) -> dict[str, int]:
    """Return the row count and an order-independent checksum."""
    row_hash = xxhash64(
        *(coalesce(name, lit(_NULL_MARKER)) for name in encoded_df.columns)
    )
    row_count, checksum = encoded_df.agg(
        count("*"), F.sum(row_hash.cast("decimal(38, 0)"))
    ).first()
    return {"rows": row_count, "checksum": int(checksum or 0) % 2**53}


def _encode_column(name: str, data_type: str) -> Column:
    column = col(name).cast("string")
    for char, escaped in _ESCAPES.items() if data_type == "string" else ():
        column = replace(column, lit(char), lit(escaped))
    return column.alias(name)


def _decode_column(name: str, data_type: str) -> Column:
    column = col(name)
    for char, escaped in reversed(_ESCAPES.items()) if data_type == "string" else ():
        column = replace(column, lit(escaped), lit(char))
    return column.cast(data_type).alias(name)
