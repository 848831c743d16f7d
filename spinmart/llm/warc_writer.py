"""Write web pages as WARC records in indexed ZIP packages.

Packages follow the WACZ layout: ``archive/data.warc.gz`` is stored without ZIP compression to allow
range reads, and ``indexes/index.cdxj`` holds the offset and length of each record.
"""

import itertools
import json
import re
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha2, struct, when

from spinmart import filesystem, scratch
from spinmart.llm import files, warc_records
from spinmart.llm.tasks import map_rows
from spinmart.operators.joins import skew_aware_join

ARCHIVE_NAME = "data.warc.gz"
PAGE_ID_FIELD = "WARC-Page-ID"
MANIFEST_COLUMNS = "package string, records bigint"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_HEADER_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")
_HOST_AND_REST_PATTERN = re.compile(r"\w+://(?:www\.)?([^/?#]*)([^#]*)")


def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    records_per_package: int = 100_000,
) -> DataFrame:
    """Archive (page_id, url, html) rows in ``folder`` and return a (package, records) manifest.

    The payload is the full UTF-8 HTML, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` gets a response record and the
    others get revisit records. Every row produces a record, including duplicate rows, and a null
    ID always produces a response. Null URLs become ``about:blank``, and whitespace in URLs is
    percent-encoded. Other columns are ignored, and empty input produces no packages.

    Each task attempt writes uniquely named files, and Spark commits only successful attempts to
    ``<folder>/manifest``, so executor loss cannot duplicate or truncate a listed package.
    """
    payload = coalesce("html", lit("")).cast("binary")
    hashed = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    can_dedup = col("page_id").isNotNull() & (F.length("payload") >= min_revisit_bytes)
    digests = hashed.select(
        "digest", when(can_dedup, struct("page_id", "url")).alias("page")
    )
    digests = scratch.materialize(digests, "digests")
    duplicate_digests = (
        digests.groupBy("digest")
        .agg(F.min("page").alias("original"), count("page").alias("pages"))
        .filter("pages > 1")
    )
    originals = scratch.materialize(duplicate_digests.drop("pages"), "originals")
    joined = skew_aware_join(
        hashed, originals, ["digest"], "left", ["page_id"], counted_in=digests
    )

    capture_time = (captured_at or datetime.now()).astimezone(timezone.utc)
    write_partition = partial(
        _write_partition, folder.rstrip("/"), capture_time, records_per_package
    )
    map_rows(joined, write_partition, MANIFEST_COLUMNS).write.parquet(
        f"{folder}/manifest"
    )
    manifest_path = filesystem.escape_glob(f"{folder}/manifest")
    return pages.sparkSession.read.schema(MANIFEST_COLUMNS).parquet(manifest_path)


def _write_partition(
    folder: str, capture_time: datetime, records_per_package: int, pages: Iterator[dict]
) -> Iterator[tuple[str, int]]:
    for first_page in pages:
        path = f"{folder}/{uuid.uuid4().hex}.zip"
        index = []
        offset = 0
        batch = itertools.chain(
            [first_page], itertools.islice(pages, records_per_package - 1)
        )
        with files.create(path) as stream, zipfile.ZipFile(stream, "w") as package:
            with package.open(
                f"archive/{ARCHIVE_NAME}", "w", force_zip64=True
            ) as archive:
                for page in batch:
                    length = archive.write(_encode_record(page, capture_time))
                    index.append(
                        _format_cdxj_line(
                            _get_target_uri(page), capture_time, offset, length
                        )
                    )
                    offset += length
            package.writestr(
                "indexes/index.cdxj", "".join(sorted(index)), zipfile.ZIP_DEFLATED
            )
        yield path, len(index)


def _get_target_uri(page: dict) -> str:
    return _UNSAFE_HEADER_CHAR_PATTERN.sub(
        lambda match: quote(match[0]), page["url"] or "about:blank"
    )


def _make_record_id(page: dict, digest: str) -> str:
    name = f"{_get_target_uri(page)} {page['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_record(page: dict, capture_time: datetime) -> bytes:
    original = page["original"]
    warc_date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(page, page["digest"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _get_target_uri(page),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": warc_records.HTTP_RESPONSE,
    }
    http_header = _HTTP_HEADER % len(page["payload"])
    if original is None or page["page_id"] in (None, original["page_id"]):
        return warc_records.encode(fields, http_header + page["payload"])
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original, page["digest"]),
        "WARC-Refers-To-Target-URI": _get_target_uri(original),
        "WARC-Refers-To-Date": warc_date,
    }
    return warc_records.encode(fields, http_header)


def _format_cdxj_line(
    url: str, capture_time: datetime, offset: int, length: int
) -> str:
    """Format a CDXJ line. The key reverses the host labels so that a site's pages sort together."""
    match = _HOST_AND_REST_PATTERN.match(url.lower())
    key = (
        f"{','.join(reversed(match[1].split('.')))}){match[2] or '/'}"
        if match
        else url.lower()
    )
    entry = {"url": url, "filename": ARCHIVE_NAME, "offset": offset, "length": length}
    return f"{key} {capture_time:%Y%m%d%H%M%S} {json.dumps(entry)}\n"
