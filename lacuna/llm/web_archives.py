"""Web archives packaged as ZIP files in the WACZ layout: WARC files stored under ``archive/``, indexes under
``indexes/``.

WARC members are stored without ZIP compression, so every record is a plain byte range of the ZIP file. Reading takes
two steps: :func:`locate_records` reads only the central directories and indexes, then :func:`read_records` fetches
the byte ranges. This splits a large archive across many tasks without extracting it.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lacuna.llm.outputs import require_empty_folder, part_count
from lacuna.llm.storage import create, open_random_access
from lacuna.llm.warc_records import (
    read_index_entries,
    format_index_line,
    read_record,
    write_record,
)
from lacuna.llm.zip_directory import STORED, data_offset, read_blocks, read_directory
from lacuna.operators.joins import join_lookup
from lacuna.sources.tables import stage, write_table

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 256 << 20
TASK_BYTES = 64 << 20
SPLIT_BYTES = 1 << 20
HEADER_BYTES = 400
BATCH_BYTES = 8 << 20
BATCH_ROWS = 10_000

_WARC_MEMBER = "archive/data.warc.gz"
_INDEX_MEMBER = "indexes/index.cdxj"
_ARCHIVE_SCHEMA = pa.schema({"archive": pa.string(), "records": pa.int64()})
_LOCATION_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "member": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        **dict(zip(_LOCATION_SCHEMA.names, _LOCATION_SCHEMA.types)),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def read_archives(
    spark: SparkSession, folder: str, pattern: str = "*.{wacz,zip}"
) -> DataFrame:
    """Read all indexed records from the archives in a folder; see :func:`read_records`.

    Returns an empty DataFrame if the folder has no archives.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    return read_records(locate_records(files.select("path")))


def locate_records(archives: DataFrame) -> DataFrame:
    """Return ``archive``, ``member``, ``offset`` and ``length`` for each record indexed by the ZIP files in ``path``.

    Offsets are relative to the start of the ZIP file. Indexes may be stored, deflated or gzipped. If an archive is
    corrupt, has no index or has deflated WARC files, the job fails with its path rather than skipping its records.
    """
    return archives.select("path").mapInArrow(
        _locate_partition_records, from_arrow_schema(_LOCATION_SCHEMA)
    )


def read_records(locations: DataFrame) -> DataFrame:
    """Fetch and parse the records at ``locations``, which may be any subset of the :func:`locate_records` output.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) describe the full payload. A revisit has no ``payload`` and
    references the response that does. A corrupt record produces a row with only its location and an ``error``.
    """
    locations = stage(locations.select(_LOCATION_SCHEMA.names))
    # Set the partition count explicitly: Spark would size tasks by the tiny location rows, not the records they read.
    n_partitions = part_count(locations, F.col("length"), TASK_BYTES)
    splits = locations.repartition(
        n_partitions, "archive", F.floor(F.col("offset") / SPLIT_BYTES)
    )
    return splits.sortWithinPartitions("archive", "offset").mapInArrow(
        _fetch_records, from_arrow_schema(_RECORD_SCHEMA)
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to an empty folder and return an archive manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the
    response and the others become revisit records, so their payloads are never shuffled. Null ids sort lowest and
    are never referenced. Duplicate rows each get a record.

    Null html is treated as empty. Whitespace in URLs is percent-encoded, and an empty URL reads back as null. Pages
    are never truncated. Other columns are ignored, and empty input writes no archives.
    """
    output_folder = require_empty_folder(pages.sparkSession, folder)
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    n_partitions = part_count(df, F.length("payload") + HEADER_BYTES, archive_bytes)
    df = df.withColumns({"size": F.length("payload"), "digest": F.sha1("payload")})
    digest_groups = df.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
    duplicates = digest_groups.agg(
        F.max("page_id").alias("response"), F.count("*").alias("copies")
    ).where("copies > 1")
    is_revisit = F.isnotnull("response") & ~F.col("page_id").eqNullSafe(
        F.col("response")
    )
    records = join_lookup(df, duplicates.drop("copies"), ["digest"]).withColumns(
        {
            "refers_to": F.when(is_revisit, F.col("response")),
            "payload": F.when(~is_revisit, F.col("payload")),
        }
    )
    timestamp = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    manifest = records.repartition(n_partitions).mapInArrow(
        partial(_write_archive_partition, output_folder, timestamp),
        from_arrow_schema(_ARCHIVE_SCHEMA),
    )
    return write_table(manifest, folder, "archives")


def _write_archive_partition(
    folder: str, captured_at: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for i in range(0, len(batch), 256)
        for page in batch[i : i + 256].to_pylist()
    )
    first_page = next(pages, None)
    if first_page is None:
        return
    partition_id = TaskContext.get().partitionId()
    uri = f"{folder}/part-{partition_id:05d}.wacz"
    index_lines = []
    offset = 0
    checksum = hashlib.sha256()
    with create(uri) as stream, zipfile.ZipFile(stream, "w") as archive:
        with archive.open(_WARC_MEMBER, "w", force_zip64=True) as warc:
            for page in chain([first_page], pages):
                page["referred_to"] = (
                    page["response"] is not None and page["refers_to"] is None
                )
                record = write_record(page, captured_at, f"{partition_id}/{offset}")
                index_lines.append(
                    format_index_line(
                        page,
                        captured_at,
                        posixpath.basename(_WARC_MEMBER),
                        offset,
                        len(record),
                    )
                )
                checksum.update(record)
                offset += warc.write(record)
        index = "".join(sorted(index_lines)).encode()
        archive.writestr(_INDEX_MEMBER, index, zipfile.ZIP_DEFLATED, zlib.Z_BEST_SPEED)
        members = [
            (_WARC_MEMBER, checksum, offset),
            (_INDEX_MEMBER, hashlib.sha256(index), len(index)),
        ]
        resources = [
            {
                "name": posixpath.basename(name),
                "path": name,
                "hash": f"sha256:{digest.hexdigest()}",
                "bytes": size,
            }
            for name, digest, size in members
        ]
        archive.writestr(
            "datapackage.json",
            json.dumps({"profile": "data-package", "resources": resources}),
        )
    yield pa.RecordBatch.from_pylist(
        [{"archive": uri, "records": len(index_lines)}], _ARCHIVE_SCHEMA
    )


def _locate_partition_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for path in chain.from_iterable(
        batch["path"].drop_null().to_pylist() for batch in batches
    ):
        try:
            for locations in batched(
                _read_record_locations(quote(path, safe="/:@")), BATCH_ROWS
            ):
                yield pa.RecordBatch.from_pylist(list(locations), _LOCATION_SCHEMA)
        except (ValueError, zlib.error) as error:
            raise ValueError(f"Cannot read {path}: {error}") from error


def _read_record_locations(uri: str) -> Iterator[dict]:
    with open_random_access(uri) as file:
        members = read_directory(file)
        indexes = [
            member
            for member in members
            if member.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
        ]
        stored_warcs = {
            posixpath.basename(member.name): (member, data_offset(file, member))
            for member in members
            if member.method == STORED
            and member.name.removesuffix(".gz").endswith(".warc")
        }
        if not indexes:
            raise ValueError("It has no index.")
        for index in indexes:
            for name, offset, length in read_index_entries(
                read_blocks(file, index), index.name.endswith(".gz")
            ):
                member, start = stored_warcs.get(posixpath.basename(name), (None, 0))
                if member is None or not 0 <= offset <= offset + length <= member.size:
                    raise ValueError(
                        f"{index.name} points outside the stored WARC files, to {name} at {offset}."
                    )
                yield {
                    "archive": uri,
                    "member": member.name,
                    "offset": start + offset,
                    "length": length,
                }


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for location, data in _read_byte_ranges(
        chain.from_iterable(batch.to_pylist() for batch in batches)
    ):
        try:
            record = read_record(data)
        except (ValueError, zlib.error) as error:
            record = {"error": str(error)}
        records.append(location | record)
        buffered_bytes += HEADER_BYTES + len(record.get("payload") or b"")
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
            records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _read_byte_ranges(locations: Iterator[dict]) -> Iterator[tuple[dict, bytes]]:
    """Yield each location with its bytes, using one range request per split. ``locations`` must be sorted."""
    for uri, archive_locations in groupby(locations, itemgetter("archive")):
        with open_random_access(uri) as file:
            for _, split in groupby(
                archive_locations, lambda location: location["offset"] // SPLIT_BYTES
            ):
                split = list(split)
                start = split[0]["offset"]
                data = file.read_at(
                    max(location["offset"] + location["length"] for location in split)
                    - start,
                    start,
                )
                for location in split:
                    relative_offset = location["offset"] - start
                    yield location, data[
                        relative_offset : relative_offset + location["length"]
                    ]
