"""Executor-side file I/O with PyArrow, for cases where Spark would skip files, load them whole or be much slower."""

import hashlib
import sys
import uuid
from collections.abc import Iterator
from fnmatch import fnmatchcase

import pyarrow as pa
from pyarrow import fs, parquet
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_READ_CHUNK_BYTES = 1 << 20


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI, which is not percent-encoded, to a PyArrow filesystem and a path within it.

    A path without a scheme resolves to the executor's local disk, so callers should apply ``Files.qualified`` first.
    """
    scheme, separator, remainder = path.partition(":/")
    if not separator or scheme == "file":
        return fs.LocalFileSystem(), f"/{remainder.lstrip('/')}" if separator else path
    authority, _, relative_path = (
        remainder[1:].partition("/")
        if remainder.startswith("/")
        else ("", "", remainder)
    )
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, f"{root.rstrip('/')}/{relative_path}"


def list_folder_entries(
    root: str, pattern: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List the entries matching ``pattern`` in each input folder.

    The ``name`` column holds folder paths relative to ``root``. Each must be empty or end with a slash.
    """
    filesystem, root_path = locate(root)
    for folder in (name for batch in batches for name in batch["name"].to_pylist()):
        entries = filesystem.get_file_info(fs.FileSelector(f"{root_path}/{folder}"))
        entries = [entry for entry in entries if fnmatchcase(entry.base_name, pattern)]
        columns = {
            "name": pa.array(
                [folder + entry.base_name for entry in entries], pa.string()
            ),
            "is_folder": pa.array(
                [entry.type == fs.FileType.Directory for entry in entries], pa.bool_()
            ),
            "size_bytes": pa.array([entry.size for entry in entries], pa.int64()),
            "modified_at": pa.array(
                [entry.mtime for entry in entries], pa.timestamp("us", "UTC")
            ),
        }
        yield pa.record_batch(columns)


def read_file_contents(
    max_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append the size, SHA-256 and content of the file at each ``path``.

    Content is null for files larger than ``max_bytes``. Only one file is held in memory at a time.
    """
    for row in (
        batch.slice(index, 1) for batch in batches for index in range(len(batch))
    ):
        filesystem, file_path = locate(row["path"][0].as_py())
        size, digest, chunks = 0, hashlib.sha256(), []
        with filesystem.open_input_stream(file_path, compression=None) as stream:
            while chunk := stream.read(_READ_CHUNK_BYTES):
                size += len(chunk)
                digest.update(chunk)
                if size <= max_bytes:
                    chunks.append(chunk)
        content = pa.array(
            [b"".join(chunks) if size <= max_bytes else None], pa.binary()
        )
        columns = [
            *row.columns,
            pa.array([size]),
            pa.array([digest.hexdigest()]),
            content,
        ]
        yield pa.record_batch(
            columns, [*row.schema.names, "size_bytes", "sha256", "content"]
        )


def write_file_per_row(
    root: str, key_col: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each row to its own Parquet file, partitioned by the unique ``key_col``, and yield the keys.

    Each file is written to a temporary path and renamed once complete. Existing files are skipped, so retries are
    idempotent.
    """
    filesystem, root_path = locate(root)
    for batch in batches:
        table = pa.table(batch.drop_columns(key_col))
        for index, key_value in enumerate(batch[key_col].to_pylist()):
            folder = f"{root_path}/{key_col}={key_value}"
            temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
            target_path = f"{folder}/row.parquet"
            if filesystem.get_file_info(target_path).type == fs.FileType.NotFound:
                filesystem.create_dir(folder)
                with filesystem.open_output_stream(temp_path) as stream:
                    parquet.write_table(
                        table.slice(index, 1),
                        stream,
                        use_dictionary=False,
                        write_statistics=False,
                    )
                filesystem.move(temp_path, target_path)
        yield batch.select([key_col])
