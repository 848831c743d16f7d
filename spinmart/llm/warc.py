"""Read WARC records from ZIP packages, such as WACZ files, without extracting them.

:func:`locate_records` reads only each package's directory and indexes, and returns one row per
record. These rows can be filtered, e.g. by ``url``, before :func:`fetch_records` reads just their
byte ranges. Ranges are repartitioned, so a large package is read by many tasks in parallel.
"""

import itertools
import json
from collections.abc import Iterable, Iterator, Sequence
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import any_value, coalesce, col, floor, struct, when

from spinmart import scratch
from spinmart.frames import get_unique_column_name
from spinmart.llm import files, warc_records
from spinmart.llm.lookups import join_lookup
from spinmart.llm.tasks import map_rows
from spinmart.llm.warc_writer import PAGE_ID_FIELD
from spinmart.llm.zip_directory import (
    STORED,
    CorruptArchiveError,
    ZipMember,
    read_directory,
    read_range,
)
from spinmart.parallel import get_parallelism

LOCATION_COLUMNS = (
    "package string, member string, url string, offset bigint, length bigint"
)
RECORD_COLUMNS = (
    "package string, offset bigint, record_id string, record_type string, url string, "
    "date string, page_id bigint, refers_to_record string, payload binary"
)

_ARCHIVE_SUFFIXES = (".warc", ".warc.gz")
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
# Reading through a gap of up to this size is cheaper than issuing a new request.
_MAX_GAP_BYTES = 1 << 16


def list_packages(
    spark: SparkSession, folder: str, pattern: str = "*.{wacz,zip}"
) -> DataFrame:
    """Recursively list the ``package`` paths in a folder that has no manifest."""
    reader = spark.read.format("binaryFile").options(recursiveFileLookup=True)
    return reader.load(folder, pathGlobFilter=pattern).select(
        col("path").alias("package")
    )


def locate_records(packages: DataFrame) -> DataFrame:
    """Return one ``LOCATION_COLUMNS`` row per record; ``offset`` is relative to the package start.

    Archives missing from the CDXJ indexes are scanned sequentially. Null ``package`` values are
    skipped and duplicates are read once. A corrupt package fails the job with an error naming it.
    """
    paths = packages.select("package").dropna()
    partitioned = paths.repartition(
        get_parallelism(packages.sparkSession), "package"
    ).distinct()
    return map_rows(partitioned, _locate_all, LOCATION_COLUMNS)


def fetch_records(locations: DataFrame, span_bytes: int = 1 << 20) -> DataFrame:
    """Read the located records as ``RECORD_COLUMNS`` rows, with nulls for missing fields.

    Nearby records within the same span of ``span_bytes`` are fetched in a single request.
    """
    spans = locations.select(
        "package", "offset", "length", floor(col("offset") / span_bytes).alias("span")
    )
    partitioned = spans.repartition(
        get_parallelism(locations.sparkSession), "package", "span"
    )
    return map_rows(
        partitioned.sortWithinPartitions("package", "offset"),
        _fetch_all,
        RECORD_COLUMNS,
    )


def read_packages(packages: DataFrame) -> DataFrame:
    """Read all records from the packages. Empty input yields an empty DataFrame."""
    return fetch_records(locate_records(packages))


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, whose ``page_id`` becomes ``refers_to``.

    These columns are all null if the referenced response is not in ``records``.
    """
    records = scratch.materialize(records, "records")
    is_revisit = col("record_type") == "revisit"
    response_col = get_unique_column_name("_response", records)
    referenced_ids = records.filter(is_revisit).select(
        col("refers_to_record").alias("record_id")
    )
    responses = (
        records.filter(~is_revisit)
        .join(referenced_ids.distinct(), "record_id", "left_semi")
        .groupBy("record_id")
        .agg(any_value(struct("page_id", *columns)).alias(response_col))
    )
    # Records without a reference join on their own id to avoid skew from null keys.
    join_key = coalesce("refers_to_record", "record_id")
    joined = join_lookup(
        records, scratch.materialize(responses, "responses"), record_id=join_key
    )
    resolved_columns = {
        name: when(is_revisit, col(response_col)[name]).otherwise(col(name))
        for name in columns
    }
    refers_to = when(is_revisit, col(response_col)["page_id"])
    return joined.withColumns({**resolved_columns, "refers_to": refers_to}).drop(
        response_col
    )


def _locate_all(packages: Iterator[dict]) -> Iterator[tuple]:
    for path in map(itemgetter("package"), packages):
        with files.open_random_access(path) as file:
            try:
                yield from ((path, *location) for location in _locate_in_package(file))
            except CorruptArchiveError as error:
                raise CorruptArchiveError(f"{path}: {error}") from error


def _locate_in_package(
    file: pa.NativeFile,
) -> Iterator[tuple[str, str | None, int, int]]:
    members = read_directory(file)
    data_offsets = {
        m: m.data_offset(file) for m in members if m.name.endswith(_ARCHIVE_SUFFIXES)
    }
    if any(archive.method != STORED for archive in data_offsets):
        raise CorruptArchiveError(
            "an archive is compressed by ZIP, so it cannot be read by range"
        )
    archives_by_name = {
        name: m for m in data_offsets for name in (m.name.rpartition("/")[2], m.name)
    }

    indexed_archives = set()
    for index in (
        member for member in members if member.name.endswith(_INDEX_SUFFIXES)
    ):
        for entry in _read_index_entries(file, index):
            archive = archives_by_name.get(entry["filename"])
            offset = int(entry["offset"])
            length = int(entry["length"])
            if archive is None or offset < 0 or offset + length > archive.size:
                raise CorruptArchiveError(f"{index.name} points outside the archives")
            indexed_archives.add(archive)
            yield archive.name, entry.get("url"), data_offsets[archive] + offset, length

    for archive in data_offsets.keys() - indexed_archives:
        offset = data_offsets[archive]
        is_compressed = archive.name.endswith(".gz")
        for length, content in warc_records.split(archive.blocks(file), is_compressed):
            url = warc_records.decode(content).fields.get("warc-target-uri")
            yield archive.name, url, offset, length
            offset += length


def _read_index_entries(file: pa.NativeFile, index: ZipMember) -> Iterator[dict]:
    blocks = index.blocks(file)
    if index.name.endswith(".gz"):
        blocks = (content for _, content in warc_records.iter_gzip_members(blocks))
    partial_line = b""
    for block in itertools.chain(blocks, [b"\n"]):
        *lines, partial_line = (partial_line + block).split(b"\n")
        for raw_json in (line.split(b" ", 2)[-1] for line in lines):
            if raw_json.startswith(b"{") and "offset" in (
                entry := json.loads(raw_json)
            ):
                yield entry


def _fetch_all(locations: Iterator[dict]) -> Iterator[tuple]:
    for path, package_locations in itertools.groupby(locations, itemgetter("package")):
        with files.open_random_access(path) as file:
            try:
                for ranges in _coalesce_ranges(package_locations):
                    yield from (
                        (path, *record) for record in _fetch_range(file, ranges)
                    )
            except CorruptArchiveError as error:
                raise CorruptArchiveError(f"{path}: {error}") from error


def _coalesce_ranges(locations: Iterable[dict]) -> Iterator[list[tuple[int, int]]]:
    """Group sorted locations into lists of nearby (start, end) ranges, one list per request."""
    for _, span_locations in itertools.groupby(locations, itemgetter("span")):
        ranges = []
        for start, length in map(itemgetter("offset", "length"), span_locations):
            if ranges and start - ranges[-1][1] > _MAX_GAP_BYTES:
                yield ranges
                ranges = []
            ranges.append((start, start + length))
        yield ranges


def _fetch_range(file: pa.NativeFile, ranges: list[tuple[int, int]]) -> Iterator[tuple]:
    base_offset = ranges[0][0]
    content = read_range(file, base_offset, max(end for _, end in ranges) - base_offset)
    for start, end in ranges:
        record = warc_records.decode(content[start - base_offset : end - base_offset])
        page_id = record.fields.get(PAGE_ID_FIELD.lower())
        header_names = ("warc-record-id", "warc-type", "warc-target-uri", "warc-date")
        yield (
            start,
            *map(record.fields.get, header_names),
            int(page_id) if page_id else None,
            record.fields.get("warc-refers-to"),
            record.payload,
        )
