"""Archives: raw files stored as table rows, which is cheaper than millions of small objects.

A line archive has ``file_path``, ``line_no`` and ``body``; a document archive has one ``body`` per
``file_path``. Restoring an archive recreates its files, so backfills can use the same loaders as
new files. Files are written on the executors, and task retries do not create duplicates.
"""

import re
import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from urllib.parse import quote, quote_plus

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    expr,
    format_string,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    substr,
    transform,
    translate,
    url_decode,
    url_encode,
    when,
)

from spinmart.parallel import repartition_scan

LINES_PER_PART = 20_000

# Applied after percent-encoding so that Spark's writers do not escape the name again.
_PATH_ESCAPES = {"*": "%2A", "~": "%7E", "%2F": ",", "%": "@"}
# Split an escaped path after each encoded slash, or before it exceeds the file name length limit.
_PATH_SEGMENT_PATTERN = "[^,]{0,199},|[^,]{1,200}"
_PATH_TERMINATOR = "~"
_SCHEME_AND_HOST = "^[^:/]+:(//[^/]*)?"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Pickle the file writer by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class LandingZone:
    """A directory of restored files; ``folder`` is its full URI, including the scheme.

    Archived paths are encoded as numbered segments: ``logs/a.json`` becomes ``d0=logs,/d1=a.json``.
    Segments are escaped to prevent path traversal and to avoid being treated as hidden files.
    """

    folder: str

    def prefix(self, archived_prefix: str = "") -> str:
        """Return the landing zone prefix for archived paths starting with ``archived_prefix``."""
        escaped = quote_plus(archived_prefix)
        for token, replacement in _PATH_ESCAPES.items():
            escaped = escaped.replace(token, replacement)
        segments = (
            f"d{depth}={segment}"
            for depth, segment in enumerate(re.findall(_PATH_SEGMENT_PATTERN, escaped))
        )
        return f"{self.folder}/{'/'.join(segments)}"

    def archived_path(self, file_path: Column) -> Column:
        """Decode a restored file's path to its original path in the archive."""
        root = re.sub(_SCHEME_AND_HOST, "", self.folder)
        relative_path = substr(
            regexp_replace(file_path, _SCHEME_AND_HOST, ""), lit(len(root) + 1)
        )
        escaped = regexp_replace(
            relative_path, rf"/d\d+=|/?{_PATH_TERMINATOR}|/part-.*", ""
        )
        return url_decode(translate(escaped, "@,", "%/"))

    def restore_lines(
        self, archive: DataFrame, lines_per_part: int = LINES_PER_PART
    ) -> None:
        """Restore a line archive with Spark's writer, as one directory of gzip parts per file.

        Valid lines stay valid and invalid lines stay invalid. Line breaks within a body are
        replaced with tabs, which JSON treats equivalently in every position. A body starting with a
        byte-order mark (BOM) is preceded by a blank line, because readers strip a file's leading BOM.
        """
        line = expr(r"replace(replace(body, '\r', '\t'), '\n', '\t')")
        bom_safe_line = when(line.startswith(_BYTE_ORDER_MARK), concat(lit("\n"), line))
        (max_depth,) = (
            archive.select("file_path")
            .distinct()
            .agg(F.max(size(_encode_path_segments())))
            .first()
        )
        partition_columns = {
            f"d{i}": coalesce(get("steps", i), lit(_PATH_TERMINATOR))
            for i in range(max_depth or 1)
        }
        lines = archive.select(
            _encode_path_segments().alias("steps"), bom_safe_line.otherwise(line)
        )
        writer = (
            lines.withColumns(partition_columns)
            .drop("steps")
            .write.mode("append")
            .partitionBy(*partition_columns)
        )
        writer.option("maxRecordsPerFile", lines_per_part).text(
            self.folder, compression="gzip"
        )

    def restore_documents(self, archive: DataFrame) -> None:
        """Restore a document archive as one file per document.

        Tasks write the files directly. Spark's writers would create a directory per document and
        commit them sequentially, which takes many times longer than loading them.
        """
        numbered_segments = transform(
            _encode_path_segments(),
            lambda segment, i: format_string("d%d=%s", i, segment),
        )
        files = repartition_scan(archive).select(
            array_join(numbered_segments, "/"), col("body").cast("binary")
        )
        files = files.toDF("path", "content")
        file_counts = files.mapInArrow(
            partial(_write_files, self.folder), "files bigint"
        )
        file_counts.write.format("noop").mode("append").save()


def _encode_path_segments() -> Column:
    escaped = url_encode("file_path")
    for token, replacement in _PATH_ESCAPES.items():
        escaped = replace(escaped, lit(token), lit(replacement))
    return regexp_extract_all(escaped, lit(_PATH_SEGMENT_PATTERN), 0)


def _write_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Atomically write one file per (relative path, content) row."""
    uri = quote(folder.replace("s3a://", "s3://", 1), safe=":/@")
    fs, root = pyarrow.fs.FileSystem.from_uri(uri)
    ensure_dir = cache(fs.create_dir)
    for batch in batches:
        for path, content in zip(*batch.to_pydict().values()):
            target_path = f"{root}/{path}{_PATH_TERMINATOR}"
            parent_dir = target_path.rpartition("/")[0]
            temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
            ensure_dir(parent_dir)
            with fs.open_output_stream(temp_path) as stream:
                stream.write(content)
            fs.move(temp_path, target_path)
        yield pa.record_batch({"files": [len(batch)]})
