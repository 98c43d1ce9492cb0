"""Tests for WARC round trips and for record boundary detection when payloads contain WARC headers."""

import gzip
import hashlib
import io
import random
import re
from collections import Counter

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, row_multiset, random_text
from wattledger.errors import DataQualityError
from wattledger.llm.warc_format import format_record, iter_record_bounds
from wattledger.llm.warc_reader import find_archives, read_warc
from wattledger.llm.warc_writer import write_warc, read_archive_manifest

# A synthetic, well-formed record to embed in payloads.
EMBEDDED_RECORD = format_record(
    {"WARC-Type": "resource", "Page-ID": 666}, b"not a real record", compress=False
)


def create_pages_df(spark, rows):
    padded_rows = [(*row, "extra", "extra") for row in rows]
    schema = "page_id long, url string, html string, digest string, payload string"
    return spark.createDataFrame(padded_rows, schema).coalesce(2)


def read_records_sequentially(content):
    """Yield each record's ID and payload by following Content-Length headers from the start of the archive."""
    while content:
        header, _, content = content.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        block = content[:size]
        content = content[size + 4 :]
        yield fields["WARC-Record-ID"], block.partition(b"\r\n\r\n")[2] or None


@pytest.mark.parametrize(
    "line", [b"v: WARC/1.0\r\n", b" v: WARC/1.0\r\n"], ids=["fields", "folded lines"]
)
def test_header_like_lines_with_magic_bytes_are_scanned_once(line):
    class ReadLimitedStream(io.BytesIO):
        lines_left = 100_000

        def readline(self):
            self.lines_left -= 1
            assert self.lines_left
            return super().readline()

    content = format_record(
        {"WARC-Type": "resource"},
        b"WARC/1.0\r\nv: \r\n" + line * 80_000,
        compress=False,
    )
    candidates = [match.start() for match in re.finditer(b"WARC/", content)]
    assert list(
        iter_record_bounds(ReadLimitedStream(content), candidates, len(content))
    ) == [(0, len(content))]


def test_candidate_inside_header_requires_subsequent_content_length():
    content = b"WARC/1.0\r\na: WARC/1.0\r\nContent-Length: 1\r\nb: WARC/1.0\r\nc: d\r\n\r\nx\r\n\r\n"
    candidates = [match.start() for match in re.finditer(b"WARC/", content)]
    assert list(iter_record_bounds(io.BytesIO(content), candidates, len(content))) == [
        (0, len(content)),
        (13, len(content)),
    ]


@pytest.mark.parametrize("compress", [False, True])
def test_round_trip_preserves_pages_and_ignores_embedded_records(
    spark, tmp_path, compress
):
    rng = random.Random(19)
    htmls = [
        *EDGE_CASE_TEXTS,
        EMBEDDED_RECORD.decode() * 60,
        "WARC/1.0\r\nContent-Length: 99999999999\r\n\r\n",
        random_text(rng, 20_000),
    ]
    htmls += [
        f"{random_text(rng, 30)}\r\n\r\n{EMBEDDED_RECORD.decode()[:-4]}"
        for _ in range(40)
    ]
    rows = [
        (page_id, f"https://example.org/{page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    archives_df = write_warc(
        create_pages_df(spark, rows),
        tmp_path / "with space",
        compress=compress,
        file_bytes=20_000,
    )
    records_df = read_warc(archives_df, range_bytes=701)
    expected = Counter(
        (page_id, url, (html or "").encode(), "response") for page_id, url, html in rows
    )
    assert (
        row_multiset(records_df, "page_id", "url", "payload", "record_type") == expected
    )
    assert archives_df.count() > 2


def test_duplicate_payloads_become_revisit_records_referring_to_lowest_page_id(
    spark, tmp_path
):
    large_payload, small_payload = "é" * 50, "x" * 99
    rows = [
        (5, "a", large_payload),
        (2, "b", large_payload),
        (2, "b", large_payload),
        (None, None, large_payload),
    ]
    rows += [(7, "c\r\n d", small_payload), (8, "", small_payload)]
    records_df = read_warc(write_warc(create_pages_df(spark, rows), tmp_path))
    assert row_multiset(
        records_df, "page_id", "url", "record_type", "refers_to", "declared_bytes"
    ) == {
        (2, "b", "response", None, 100): 2,
        (5, "a", "revisit", 2, 100): 1,
        (None, None, "revisit", 2, 100): 1,
        (7, "c%0D%0A%20d", "response", None, 99): 1,
        (8, "", "response", None, 99): 1,
    }
    original = records_df.filter("page_id = 2").first()
    digest = f"sha256:{hashlib.sha256(large_payload.encode()).hexdigest()}"
    revisits = row_multiset(
        records_df.filter("record_type = 'revisit'"),
        "refers_to_record",
        "declared_digest",
        "payload",
    )
    assert revisits == {(original.record_id, digest, None): 2}
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    assert (content.count(b"WARC/1.1\r\n"), content.count(large_payload.encode())) == (
        6,
        2,
    )
    assert Counter(read_records_sequentially(content)) == row_multiset(
        records_df, "record_id", "payload"
    )
    assert len(row_multiset(records_df, "record_id")) == 6


def test_nested_archive_is_read_as_single_record(spark, tmp_path):
    inner_archive = gzip.compress(EMBEDDED_RECORD) * 40
    outer_records = [
        format_record({"WARC-Type": "resource"}, block, compress=False)
        for block in (b"first", inner_archive, b"last")
    ]
    (tmp_path / "nested one.warc.gz").write_bytes(
        b"".join(gzip.compress(record, 0) for record in outer_records)
    )
    (tmp_path / "empty.warc").touch()
    archives_df = find_archives(spark, tmp_path)
    records_df = read_warc(archives_df.union(archives_df), range_bytes=300)
    assert [row.payload for row in records_df.orderBy("offset").collect()] == [
        b"first",
        inner_archive,
        b"last",
    ]


def test_truncated_record_raises_in_strict_mode_and_stops_reading_otherwise(
    spark, tmp_path
):
    (tmp_path / "cut.warc").write_bytes(
        EMBEDDED_RECORD * 2 + EMBEDDED_RECORD[:-9] + EMBEDDED_RECORD
    )
    with pytest.raises(
        DataQualityError, match=f"no record at offset {2 * len(EMBEDDED_RECORD)}"
    ):
        read_warc(find_archives(spark, tmp_path))
    assert read_warc(find_archives(spark, tmp_path), strict=False).count() == 2


def test_ignores_orphan_files_from_failed_attempts(spark, tmp_path):
    write_warc(create_pages_df(spark, []), tmp_path)
    (tmp_path / "left-behind.warc.gz").write_bytes(gzip.compress(EMBEDDED_RECORD))
    assert read_warc(read_archive_manifest(spark, tmp_path)).isEmpty()
