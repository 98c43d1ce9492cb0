"""Write web pages to WARC archives, deduplicating identical payloads as revisit records."""

import datetime as dt
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    sequence,
    sha2,
    struct,
    when,
)

from wattledger.functions import alias_columns
from wattledger.llm.corpus import id_sort_key, store, text_or_empty
from wattledger.llm.warc_format import format_record
from wattledger.operators.joins import null_safe_semi_join, null_safe_anti_join
from wattledger.plans.terms import DEFAULT_RUN_DATE, run_timestamp
from wattledger.sinks.files import HadoopFiles, escape_glob
from wattledger.sources.task_files import locate

DEFAULT_CAPTURE_TIME = run_timestamp(DEFAULT_RUN_DATE)

# The profile URI that the WARC standard defines for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "manifest.parquet"
_MANIFEST_COLUMNS = "name string, length long, n_records long"


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: dt.datetime = DEFAULT_CAPTURE_TIME,
    min_revisit_bytes: int = 100,
    compress: bool = True,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the folder's archive manifest.

    Among pages with the same payload of at least ``min_revisit_bytes``, the one with the smallest id is written as a
    response and the others as revisit records. Rows tied for the smallest id are all responses, and null ids sort last.
    Null html becomes an empty payload, a null id or url omits that header field, and control characters and spaces in
    a url are percent-encoded. Other columns are ignored. Every record gets a unique id, even for duplicate rows. Empty
    input produces no archives.

    Each task attempt writes uniquely named files, and Spark commits a manifest of those from successful attempts, so
    orphaned files from a lost executor are never read. The folder must not already contain a manifest.
    """
    folder = HadoopFiles(pages.sparkSession, str(folder)).qualified(str(folder))
    date = f"{captured_at.astimezone(dt.UTC):%Y-%m-%dT%H:%M:%SZ}"
    rows = pages.select(
        "page_id",
        "url",
        *alias_columns(
            rank=id_sort_key("page_id"), payload=text_or_empty("html").cast("binary")
        ),
    )
    rows = rows.withColumn("digest", sha2("payload", 256))
    payloads = rows.filter(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    payloads = payloads.agg(
        *alias_columns(original=F.min(struct("rank", "url")), latest=F.max("rank"))
    )
    # Materialize so that Spark knows the size: it broadcasts a small table, and otherwise splits skewed partitions.
    originals = store(
        payloads.filter("original.rank < latest").select("digest", "original"),
        "originals",
    )
    is_revisit = col("original.rank") < col("rank")
    captures = _number_duplicates(rows).join(originals, "digest", "left")
    captures = captures.select(
        *("page_id", "url", "digest", "copy"),
        F.length("payload").alias("size"),
        when(is_revisit, col("original")).alias("refers_to"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("body"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _format_page_record(date, compress, **page)
            for batch in batches
            for page in batch.to_pylist()
        )
        filesystem, fs_path = locate(folder)
        for first_record in records:
            name = f"{uuid.uuid4().hex}.warc{'.gz' * compress}"
            n_records = 1
            filesystem.create_dir(fs_path)
            with filesystem.open_output_stream(
                f"{fs_path}/{name}", compression=None, buffer_size=1 << 20
            ) as archive:
                length = archive.write(first_record)
                while length < file_bytes and (record := next(records, None)):
                    length, n_records = length + archive.write(record), n_records + 1
            yield pa.record_batch(
                {"name": [name], "length": [length], "n_records": [n_records]}
            )

    captures.mapInArrow(write_partition, _MANIFEST_COLUMNS).write.parquet(
        f"{folder}/{_MANIFEST}"
    )
    return read_archive_manifest(pages.sparkSession, folder)


def read_archive_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path``, ``length`` and ``n_records`` of each archive that ``write_warc`` committed to a folder."""
    folder = HadoopFiles(spark, str(folder)).qualified(str(folder))
    manifest = spark.read.schema(_MANIFEST_COLUMNS).parquet(
        f"{escape_glob(folder)}/{_MANIFEST}"
    )
    return manifest.select(
        concat(lit(f"{folder}/"), "name").alias("path"), "length", "n_records"
    )


def _number_duplicates(rows: DataFrame) -> DataFrame:
    """Number identical rows from 1 in a ``copy`` column. Only duplicate rows' payloads are shuffled, once per task."""
    duplicate_keys = store(
        rows.groupBy("page_id", "url", "digest")
        .count()
        .filter("count > 1")
        .drop("count"),
        "twins",
    )
    if duplicate_keys.isEmpty():
        return rows.withColumn("copy", lit(1))
    duplicate_counts = (
        null_safe_semi_join(rows, duplicate_keys).groupBy(*rows.columns).count()
    )
    numbered = duplicate_counts.select(
        *rows.columns, explode(sequence(lit(1), "count")).alias("copy")
    )
    return (
        null_safe_anti_join(rows, duplicate_keys)
        .withColumn("copy", lit(1))
        .union(numbered)
    )


def _format_page_record(
    date: str,
    compress: bool,
    page_id: int | None,
    url: str | None,
    digest: str,
    copy: int,
    size: int,
    refers_to: dict | None,
    body: bytes,
) -> bytes:
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _make_record_id(page_id, url, digest, copy),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    if refers_to is not None:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(
            refers_to["rank"], refers_to["url"], digest, 1
        )
        fields["Refers-To-Page-ID"] = refers_to["rank"]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    return format_record(fields, http_header.encode() + body, compress)


def _make_record_id(*key_parts: int | str | None) -> str:
    """Derive a deterministic id from the page and its payload, so a revisit can reference another task's record."""
    return f"<{uuid.UUID(bytes=hashlib.sha1(repr(key_parts).encode()).digest()[:16], version=5).urn}>"
