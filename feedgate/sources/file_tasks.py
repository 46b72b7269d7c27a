"""List, verify, copy and move files from inside Spark tasks.

This module is shipped to the executors with each task, so it imports no other feedgate modules.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs

ROWS_PER_BATCH = 10_000

# Hadoop's suffix for a file that is still being copied; Spark's readers skip such files.
IN_FLIGHT_SUFFIX = "._COPYING_"

# Subfolder that retains the original when a file is copied to an archive on another file system.
COPIED_FOLDER = "_archived"

# File extensions that Spark's readers decompress, mapped to the codec used for integrity checks.
CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd"}

_CHUNK_BYTES = 1 << 20
_URI_PATTERN = re.compile(r"([^:]+):(?://([^/]*))?(.*)", re.DOTALL)


class FileSystemCache:
    """Caches file systems so that a task opens each one only once."""

    def __init__(self) -> None:
        self._opened: dict[str, tuple[fs.FileSystem, str]] = {}

    def resolve(self, location: str) -> tuple[fs.FileSystem, str]:
        """Resolve a qualified Hadoop path (not URL-encoded) to a file system and a path in it."""
        scheme, authority, path = _URI_PATTERN.fullmatch(location).groups()
        root_uri = f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}/"
        if root_uri not in self._opened:
            self._opened[root_uri] = fs.FileSystem.from_uri(root_uri)
        filesystem, root_path = self._opened[root_uri]
        return filesystem, root_path.rstrip("/") + path


def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """List each row's `folder` at its `location` non-recursively, emitting one row per entry."""
    schema = pa.schema(
        {
            "file_path": pa.string(),
            "folder": pa.string(),
            "file_name": pa.string(),
            "file_size": pa.int64(),
            "modified_at": pa.timestamp("us", "UTC"),
            "is_dir": pa.bool_(),
        }
    )
    fs_cache = FileSystemCache()
    for row in (row for batch in batches for row in batch.to_pylist()):
        filesystem, path = fs_cache.resolve(row["location"])
        file_infos = filesystem.get_file_info(
            fs.FileSelector(path, allow_not_found=True)
        )
        for start in range(0, len(file_infos), ROWS_PER_BATCH):
            entries = [
                {
                    "file_path": row["folder"] + entry.base_name,
                    "folder": row["folder"],
                    "file_name": entry.base_name,
                    "file_size": entry.size or 0,
                    "modified_at": entry.mtime,
                    "is_dir": entry.type == fs.FileType.Directory,
                }
                for entry in file_infos[start : start + ROWS_PER_BATCH]
                if not entry.base_name.endswith(IN_FLIGHT_SUFFIX)
            ]
            yield pa.RecordBatch.from_pylist(entries, schema)


def inspect_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read each row's `location` in full and emit its `run_id`, `fingerprint` and `damage`.

    `damage` only reports problems with the file itself. Storage errors fail the task.
    """
    schema = pa.schema(dict.fromkeys(["run_id", "fingerprint", "damage"], pa.string()))
    fs_cache = FileSystemCache()
    for batch in batches:
        results = [
            row | _inspect_file(*fs_cache.resolve(row["location"]))
            for row in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(results, schema)


def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copy each row's `source` to its `target`."""
    fs_cache = FileSystemCache()
    for batch in batches:
        for row in batch.to_pylist():
            _copy_file(
                *fs_cache.resolve(row["source"]), *fs_cache.resolve(row["target"])
            )
        yield batch


def move_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Move each row's `source` to its `target` and add a `failure` message, null on success."""
    fs_cache = FileSystemCache()
    for batch in batches:
        failures = []
        for row in batch.select(["source", "target", "file_size"]).to_pylist():
            try:
                _move_file(row["source"], row["target"], row["file_size"], fs_cache)
                failures.append(None)
            except OSError as error:
                failures.append(
                    f"Could not move {row['source']} to the archive: {error}"
                )
        yield batch.append_column("failure", pa.array(failures, pa.string()))


class _HashingStream:
    """Stream wrapper that hashes the bytes read and records whether a storage read failed."""

    closed = False

    def __init__(self, stream: pa.NativeFile):
        self.digest = hashlib.sha256()
        self.failed = False
        self._stream = stream

    def read(self, size: int) -> bytes:
        self.failed = True
        chunk = self._stream.read(size)
        self.failed = False
        self.digest.update(chunk)
        return chunk

    def close(self) -> None:
        self.closed = True


def _inspect_file(filesystem: fs.FileSystem, path: str) -> dict[str, str]:
    try:
        raw_stream = filesystem.open_input_stream(path, compression=None)
    except (FileNotFoundError, PermissionError) as error:
        if (
            filesystem.get_file_info(path.rpartition("/")[0]).type
            != fs.FileType.Directory
        ):
            raise
        return {"damage": f"The file cannot be opened: {error}"}
    with raw_stream:
        hashing_stream = _HashingStream(raw_stream)
        codec = CODECS.get(path.rpartition(".")[2])
        reader = (
            pa.CompressedInputStream(pa.PythonFile(hashing_stream, "r"), codec)
            if codec
            else hashing_stream
        )
        try:
            while reader.read(_CHUNK_BYTES):
                pass
        except OSError as error:
            if hashing_stream.failed:
                raise
            return {"damage": f"The {codec} archive is damaged: {error}"}
    return {"fingerprint": hashing_stream.digest.hexdigest()}


def _move_file(source: str, target: str, size: int, fs_cache: FileSystemCache) -> None:
    """Rename a file. Across file systems, copy it and retain the original in `COPIED_FOLDER`."""
    source_fs, source_path = fs_cache.resolve(source)
    target_fs, target_path = fs_cache.resolve(target)
    is_cross_fs = not source_fs.equals(target_fs)
    retained_path = f"{source_path.rpartition('/')[0]}/{COPIED_FOLDER}/{target_path.rpartition('/')[2]}"
    rename_target = retained_path if is_cross_fs else target_path
    # Targets are unique per load attempt, so an existing one was moved before a task retry.
    if source_fs.get_file_info(rename_target).is_file:
        return
    if source_fs.get_file_info(source_path).size != size:
        raise OSError("it has changed or gone since it was listed")
    if is_cross_fs:
        _copy_file(source_fs, source_path, target_fs, target_path)
    source_fs.create_dir(rename_target.rpartition("/")[0])
    source_fs.move(source_path, rename_target)


def _copy_file(
    source_fs: fs.FileSystem, source: str, target_fs: fs.FileSystem, target: str
) -> None:
    """Copy the raw bytes to a temporary file that listings skip, then rename it to `target`."""
    temp_path = f"{target}.{uuid.uuid4().hex[:8]}{IN_FLIGHT_SUFFIX}"
    target_fs.create_dir(target.rpartition("/")[0])
    with (
        source_fs.open_input_stream(source, compression=None) as reader,
        target_fs.open_output_stream(temp_path, compression=None) as writer,
    ):
        while chunk := reader.read(_CHUNK_BYTES):
            writer.write(chunk)
    target_fs.move(temp_path, target)
