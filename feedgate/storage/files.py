"""File system utilities built on the same Hadoop connectors as Spark's readers."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystemClient:
    """Client for any Hadoop-compatible file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession):
        self._hadoop_fs = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop_fs.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path as Spark resolves it, including scheme and authority."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.isFile(hadoop_path)

    def glob(self, folder: str, pattern: str) -> list[str]:
        """Return sorted full paths matching `pattern` under `folder`, or [] if it is missing."""
        fs, hadoop_path = self._resolve(f"{escape_glob(folder)}/{pattern}")
        return sorted(
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        )

    def files_below(self, folder: str) -> Iterator[str]:
        """Recursively yield the full path of every file under `folder`."""
        for path in self.glob(folder, "*"):
            yield from [path] if self.is_file(path) else self.files_below(path)

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig", errors="replace")
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> bool:
        """Create a small text file if it does not exist. Readers never see a partial write."""
        if self.exists(path):
            return False
        temp_path = f"{path}.{uuid.uuid4().hex}.part"
        fs, hadoop_path = self._resolve(temp_path)
        if fs.getUri().getScheme() == "file":
            # Skip Hadoop's checksum sidecar file, which would make reads fail after a manual edit.
            fs = self._hadoop_fs.FileSystem.getLocal(self._configuration).getRaw()
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)
        return True

    def rename(self, source: str, destination: str) -> None:
        """Rename a file or folder, failing if the destination already exists."""
        fs, source_path = self._resolve(source)
        if self.exists(destination) or not fs.rename(
            source_path, self._path(destination)
        ):
            raise OSError(f"Could not rename {source} to {destination}")

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a temporary folder under `parent` and delete it when the context exits."""
        path = f"{parent}/staging-{uuid.uuid4().hex}"
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)
        try:
            yield path
        finally:
            fs.delete(hadoop_path, True)

    def _resolve(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
