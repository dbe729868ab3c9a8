import base64
import gzip
import hashlib
import io
import json
import zipfile
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from lacuna.llm.web_archives import read_archives, write_archives
from lacuna.llm.zip_directory import data_offset, read_blocks, read_directory
from lacuna.sources.tables import create_literal_table
from tests.llm.corpora import random_text, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
ZIP_MEMBERS = {
    "empty": b"",
    "stored/é.warc": b"0123456789" * 30,
    "deflated": random_text(1, 400_000).encode(),
}


def build_zip(members: dict[str, bytes], comment: bytes = b"") -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, content in members.items():
            archive.writestr(
                name,
                content,
                zipfile.ZIP_DEFLATED if "deflated" in name else zipfile.ZIP_STORED,
            )
    return buffer.getvalue()


def build_cdx_index(records: list[bytes], filename: str) -> bytes:
    offsets = accumulate(map(len, records), initial=0)
    entries = [
        {"filename": filename, "offset": str(offset), "length": len(record)}
        for offset, record in zip(offsets, records)
    ]
    return "\n".join(
        f"org,example)/ 2020 {json.dumps(entry)}" for entry in entries
    ).encode()


@pytest.mark.parametrize("zip64", [False, True])
def test_central_directory_locates_every_member(zip64, monkeypatch):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 20)
    data = build_zip(
        ZIP_MEMBERS,
        comment=b"PK\x05\x06 is the signature of the record that precedes this comment",
    )
    file = pa.BufferReader(data)
    members = read_directory(file)
    assert (b"PK\x06\x06" in data[-200:]) == zip64
    assert {
        member.name: b"".join(read_blocks(file, member)) for member in members
    } == ZIP_MEMBERS
    assert file.read_at(4, data_offset(file, members[1]) + 13) == b"3456"


def test_rejects_corrupt_zip_files():
    # The corruption in these files is synthetic.
    data = build_zip({"a": b"content"})
    for corrupt_data in (
        b"",
        b"not a zip file at all, just some text",
        data[:-3],
        data.replace(b"PK\x01\x02", b"XXXX"),
    ):
        with pytest.raises(ValueError):
            read_directory(pa.BufferReader(corrupt_data))
    file = pa.BufferReader(data.replace(b"content", b"CONTENT"))
    with pytest.raises(ValueError, match="checksum"):
        list(read_blocks(file, read_directory(file)[0]))


def test_pages_round_trip_with_large_duplicates_as_revisit_records(
    spark, tmp_path, any_size
):
    large_html = "é" * 500
    small_html = "x" * 999
    warc_like_html = "WARC/1.1\r\nContent-Length: 3\r\n\r\n\x00" + random_text(
        2, 200_000
    )
    html_by_id = {
        1: large_html,
        9: large_html,
        4: large_html,
        None: large_html,
        2: small_html,
        3: small_html,
        5: None,
        6: "",
        7: warc_like_html,
    }
    rows = [
        (page_id, f"https://example.org/{page_id}", html)
        for page_id, html in html_by_id.items()
    ]
    rows += [
        (1, None, large_html),
        (2, "https://example.org/a b\r\nWARC-Type: x", small_html),
    ]
    archive_dir = tmp_path / "web archives"
    write_archives(
        with_conflicting_columns(create_literal_table(spark, rows, PAGES_SCHEMA)),
        str(archive_dir),
        archive_bytes=500_000,
    )
    records = read_archives(spark, str(archive_dir)).collect()

    assert Counter(record.page_id for record in records) == Counter(
        page_id for page_id, *_ in rows
    )
    assert {None, "https://example.org/a%20b%0D%0AWARC-Type:%20x"} < {
        record.url for record in records
    }
    response_id = next(record.record_id for record in records if record.page_id == 9)
    for record in records:
        payload = (html_by_id[record.page_id] or "").encode()
        assert (record.payload_bytes, record.payload_digest) == (
            len(payload),
            hashlib.sha1(payload).hexdigest(),
        )
        is_revisit = record.page_id in (1, 4, None)
        expected = (
            ("revisit", 9, response_id, None)
            if is_revisit
            else ("response", None, None, payload)
        )
        assert (
            record.record_type,
            record.refers_to,
            record.refers_to_record,
            record.payload,
        ) == expected
    warcs = [
        gzip.decompress(zipfile.ZipFile(path).read("archive/data.warc.gz"))
        for path in archive_dir.glob("*.wacz")
    ]
    assert (
        b"".join(warcs).count(b"WARC-Record-ID")
        == len({record.record_id for record in records})
        == len(rows)
    )
    assert len(warcs) > 1


def test_reads_third_party_archives_and_reports_corrupt_records(spark, tmp_path):
    # These records are synthetic, and the last one is deliberately truncated.
    digest = hashlib.sha1(b"hi").digest()
    uncompressed_records = [
        b"WARC/1.0\r\nwarc-type: resource\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n",
        b"WARC/1.0\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n"
        b"WARC-Payload-Digest: sha1:%s\r\n\r\n" % base64.b32encode(digest),
    ]
    compressed_records = [gzip.compress(uncompressed_records[0])[:-9]]
    members = {
        "archive/a.warc": b"".join(uncompressed_records),
        "archive/b.warc.gz": b"".join(compressed_records),
        "indexes/a.cdx.gz": b"".join(
            gzip.compress(line + b"\n")
            for line in build_cdx_index(uncompressed_records, "a.warc").split(b"\n")
        ),
        "indexes/deflated.cdxj": build_cdx_index(compressed_records, "b.warc.gz"),
    }
    (tmp_path / "crawl.zip").write_bytes(build_zip(members))
    resource, revisit, corrupt = (
        read_archives(spark, str(tmp_path)).orderBy("offset").collect()
    )
    assert (
        resource.payload == b"hi"
        and resource.payload_digest == revisit.payload_digest == digest.hex()
    )
    assert corrupt.error and corrupt.member == "archive/b.warc.gz"


def test_non_seekable_warc_raises_error_with_archive_name(spark, tmp_path):
    (tmp_path / "bad.wacz").write_bytes(
        build_zip(
            {"deflated.warc": b"x", "i.cdxj": build_cdx_index([b"x"], "deflated.warc")}
        )
    )
    with pytest.raises(PythonException, match="bad.wacz"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        write_archives(
            create_literal_table(spark, [], PAGES_SCHEMA), str(tmp_path)
        ).count()
        == 0
    )
    assert read_archives(spark, str(tmp_path)).count() == 0
