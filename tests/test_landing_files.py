"""Tests for writing and reading many small snapshots without one task or process per file."""

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import parse_datetime
from tests.test_snapshots import build_sqlite_database
from wattledger.sources import task_files
from wattledger.sources.raw import DOWNLOAD_SCHEMA


def create_downloads_df(spark, count):
    contents = [
        build_sqlite_database(f"CREATE TABLE t{index} (a INTEGER);", tables=1)
        for index in range(count)
    ]
    rows = [
        (index, "a.db", parse_datetime("2025-01-01"), content)
        for index, content in enumerate(contents)
    ]
    return spark.createDataFrame(rows, DOWNLOAD_SCHEMA)


def test_task_retry_does_not_overwrite_completed_files(tmp_path):
    for keys, content in ((["a"], b"first"), (["a", "b"], b"second")):
        batch = pa.record_batch({"key": keys, "content": [content] * len(keys)})
        list(task_files.write_file_per_row(str(tmp_path), "key", [batch]))
    content_by_partition = {
        path.parent.name: pq.ParquetFile(path).read()["content"].to_pylist()
        for path in tmp_path.glob("*/*")
    }
    assert content_by_partition == {"key=a": [b"first"], "key=b": [b"second"]}
