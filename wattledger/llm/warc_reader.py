"""Read WARC archives in parallel byte ranges, validating record boundaries by reachability from offset 0.

A task that starts mid-archive cannot distinguish a real record from one embedded in a payload. Each task therefore only
reports candidates: every offset at which a well-formed record appears to start, and the offset of its successor. The
real records are those on the chain of successors from offset 0. Pointer jumping finds them, first within each range and
then across ranges, in a number of steps logarithmic in the archive length.
"""

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, coalesce, col, explode, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema

from wattledger.errors import DataQualityError
from wattledger.functions import alias_columns
from wattledger.llm.corpus import store
from wattledger.llm.warc_format import (
    GZIP_MAGIC,
    PLAIN_MAGIC,
    open_archive,
    read_record,
    iter_record_bounds,
    parse_http_message,
    parse_int64,
)
from wattledger.schemas import BINARY, LONG, TEXT, schema
from wattledger.sinks.files import escape_glob

RECORD_SCHEMA = schema(
    (TEXT, "path"),
    (LONG, "offset"),
    (TEXT, "record_type record_id url date"),
    (LONG, "page_id refers_to"),
    (TEXT, "refers_to_record declared_digest"),
    (LONG, "declared_bytes"),
    (BINARY, "payload"),
)
_MAGIC = re.compile(re.escape(PLAIN_MAGIC) + b"|" + re.escape(GZIP_MAGIC))
_BYTE_RANGES_PER_TASK = 32


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of every ``.warc`` and ``.warc.gz`` file under a folder."""
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    return spark.read.load(escape_glob(str(folder)), "binaryFile", **options).select(
        "path", "length"
    )


def read_warc(
    archives: DataFrame, range_bytes: int = 4 << 20, strict: bool = True
) -> DataFrame:
    """Read the archives, given by ``path`` and ``length``, into one ``RECORD_SCHEMA`` row per record.

    Records may be uncompressed or gzipped individually, and of any size. ``payload`` is the body for HTTP messages and
    the whole content block otherwise. A revisit record has a null payload, but declares the digest and size of the
    original payload. Missing fields are null. Input rows are deduplicated; empty archives and rows with nulls are
    skipped.

    If the record chain breaks before the end of an archive, ``strict`` mode raises ``DataQualityError``. Otherwise the
    records before the corruption are returned. Tasks open the files with ``pyarrow.fs``, and payloads are never
    shuffled.
    """
    archives = (
        archives.select("path", "length").dropna().where(col("length") > 0).distinct()
    )
    n_ranges = ceil(col("length") / range_bytes)
    total_ranges, max_ranges = (
        archives.agg(F.sum(n_ranges), F.max(n_ranges)).fillna(1).first()
    )
    parallelism = archives.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        min(total_ranges, 2 * parallelism),
        math.ceil(total_ranges / _BYTE_RANGES_PER_TASK),
    )

    starts = sequence(lit(0), col("length") - 1, lit(range_bytes))
    ranges = archives.withColumn("start", explode(starts)).withColumn(
        "end", col("start") + range_bytes
    )
    candidate_schema = "path string, offset long, successor long, exit long"
    candidates = store(
        ranges.repartition(n_partitions).mapInArrow(_scan_ranges, candidate_schema),
        "boundaries",
    )
    segments = _find_reachable_segments(candidates, longest_chain=max_ranges)
    if strict:
        verified_lengths = segments.groupBy("path").agg(F.max("exit").alias("verified"))
        corrupt = (
            archives.join(verified_lengths, "path", "left")
            .fillna(0)
            .where("verified < length")
            .first()
        )
        if corrupt:
            raise DataQualityError(
                f"{corrupt.path} has no record at offset {corrupt.verified} of {corrupt.length}"
            )
    return segments.repartition(n_partitions).mapInArrow(_read_segments, RECORD_SCHEMA)


def _scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the candidate records that start in each byte range.

    A candidate's ``exit`` is the offset at which its chain leaves the range or breaks.
    """
    for split in (row for batch in batches for row in batch.to_pylist()):
        with open_archive(split["path"]) as archive:
            archive.seek(split["start"])
            content = archive.read(split["end"] - split["start"] + len(PLAIN_MAGIC))
            magic_offsets = (
                split["start"] + match.start() for match in _MAGIC.finditer(content)
            )
            bounds = list(
                iter_record_bounds(
                    archive,
                    (offset for offset in magic_offsets if offset < split["end"]),
                    split["length"],
                )
            )
        if bounds:
            offsets, successors = np.array(bounds).T
            next_idx = np.minimum(np.searchsorted(offsets, successors), len(bounds) - 1)
            tail_idx = np.where(
                offsets[next_idx] == successors, next_idx, np.arange(len(bounds))
            )
            for _ in range(len(bounds).bit_length()):
                tail_idx = tail_idx[tail_idx]
            paths = [split["path"]] * len(bounds)
            yield pa.record_batch(
                {
                    "path": paths,
                    "offset": offsets,
                    "successor": successors,
                    "exit": successors[tail_idx],
                }
            )


def _find_reachable_segments(candidates: DataFrame, longest_chain: int) -> DataFrame:
    """Return the segments reachable from offset 0, from the ``offset`` where the chain enters a range to its ``exit``.

    Each pointer-jumping iteration marks the targets of reached candidates as reached, and doubles every pointer's span.
    """
    join_keys = ["path", "offset"]
    entry_offsets = candidates.select(
        "path", explode(array(lit(0), "exit")).alias("offset")
    ).distinct()
    nodes = candidates.join(entry_offsets, join_keys, "left_semi")
    nodes = store(
        nodes.select(
            *join_keys,
            "exit",
            *alias_columns(target="exit", reached=col("offset") == 0),
        ),
        "chain",
    )
    for _ in range((longest_chain - 1).bit_length()):
        reached_targets = nodes.where("reached").select(
            "path", *alias_columns(offset="target", marked=lit(True))
        )
        next_hops = nodes.select(
            "path", *alias_columns(target="offset", further="target")
        )
        joined = nodes.join(reached_targets, join_keys, "left").join(
            next_hops, ["path", "target"], "left"
        )
        updated_columns = alias_columns(
            target="further", reached=coalesce("marked", "reached")
        )
        nodes = store(joined.select(*join_keys, "exit", *updated_columns), "chain")
    return nodes.where("reached").select(*join_keys, "exit")


def _read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    arrow_schema = to_arrow_schema(RECORD_SCHEMA)
    for segment in (row for batch in batches for row in batch.to_pylist()):
        records, offset = [], segment["offset"]
        with open_archive(segment["path"]) as archive:
            while offset < segment["exit"]:
                records.append(
                    {
                        "path": segment["path"],
                        "offset": offset,
                        **_describe(*read_record(archive, offset)),
                    }
                )
                offset = archive.tell()
        yield pa.RecordBatch.from_pylist(records, arrow_schema)


def _describe(fields: dict[str, str], block: bytes) -> dict:
    is_http = fields.get("content-type", "").startswith("application/http")
    headers, payload = parse_http_message(block) if is_http else ({}, block)
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "page_id": parse_int64(fields.get("page-id")),
        "refers_to": parse_int64(fields.get("refers-to-page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
        "declared_digest": fields.get("warc-payload-digest"),
        "declared_bytes": parse_int64(headers.get("content-length")),
        "payload": None if fields.get("warc-type") == "revisit" else payload,
    }
