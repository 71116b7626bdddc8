"""Access to small files and directories through the Hadoop FileSystem API."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession

VERSION_DIGITS = 10


class StoragePath:
    """A path on any Hadoop-compatible file system. No method deletes or overwrites existing data."""

    def __init__(self, spark: SparkSession, path: object) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def size(self) -> int:
        """Return the total size in bytes of the file or directory, using only file system metadata."""
        if not self.exists():
            raise FileNotFoundError(f"nothing is stored at {self}")
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def move_to(self, target: StoragePath) -> None:
        """Rename this path to ``target``, which must not already exist."""
        fs, path = self._resolve()
        if target.exists() or not fs.rename(path, target._resolve()[1]):
            raise FileExistsError(
                f"cannot move {self} to {target}; is another writer at work?"
            )

    def write_bytes(self, content: bytes) -> None:
        """Create this file and its parent directory, renaming a temp file so readers never see a partial write."""
        temp_file = (
            StoragePath(self.spark, self.path.rpartition("/")[0])
            / f"_draft-{uuid.uuid4().hex}"
        )
        fs, path = temp_file._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def read_bytes(self) -> bytes:
        if not self.exists():
            raise FileNotFoundError(f"nothing is stored at {self}")
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def save_document(self, content: dict[str, Any]) -> None:
        """Write ``content`` as the next numbered version of this directory's JSON document."""
        self._version(self._newest_version() + 1).write_bytes(
            json.dumps(content, default=str).encode()
        )

    def load_document(self) -> dict[str, Any] | None:
        """Return the latest version of this directory's JSON document, or None if there is none."""
        version = self._newest_version()
        return json.loads(self._version(version).read_bytes()) if version else None

    def _version(self, version: int) -> StoragePath:
        return self / f"{version:0{VERSION_DIGITS}d}.json"

    def _newest_version(self) -> int:
        """Return the latest version number, or 0. Versions are contiguous, so a binary search avoids a full listing."""
        upper_bound = 1
        while self._version(upper_bound).exists():
            upper_bound *= 2
        candidates = range(upper_bound // 2 + 1, upper_bound)
        return upper_bound // 2 + bisect_left(
            candidates, True, key=lambda version: not self._version(version).exists()
        )

    def _resolve(self) -> tuple[Any, Any]:
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path
