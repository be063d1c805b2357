"""Small file-system helpers over Hadoop's FileSystem API.

They work on any Hadoop-compatible store (HDFS, object stores, local) and
only touch metadata: listing folder names, checking that a path exists,
renaming a staged folder into place, and removing a folder this process
staged itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


def _is_hidden(name: str) -> bool:
    return name.startswith("_") or name.startswith(".")


@dataclass(frozen=True)
class FileSystem:
    spark: SparkSession

    def _path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def list_folders(self, path: str, include_hidden: bool = False) -> list[str]:
        """Names of the sub-folders of ``path`` (hidden ``_``/``.`` names skipped)."""
        if not self.exists(path):
            return []
        names = [
            s.getPath().getName()
            for s in self._fs(path).listStatus(self._path(path))
            if s.isDirectory()
        ]
        return sorted(n for n in names if include_hidden or not _is_hidden(n))

    def has_data(self, path: str) -> bool:
        """True for a file, or a folder holding at least one visible file."""
        return bool(self.file_sizes(path))

    def file_sizes(self, path: str) -> dict[str, int]:
        """Name and length of a file, or of each visible file in a folder; none if there is no such path."""
        if not self.exists(path):
            return {}
        found = self._fs(path).listStatus(self._path(path))
        return {s.getPath().getName(): s.getLen() for s in found if s.isFile() and not _is_hidden(s.getPath().getName())}

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def read_text(self, path: str) -> str | None:
        """The text of a small file; None if there is none."""
        if not self.exists(path):
            return None
        source = self._fs(path).open(self._path(path))
        try:
            return bytes(source.readAllBytes()).decode("utf-8", "replace")
        finally:
            source.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small file, replacing one of the same name."""
        target = self._fs(path).create(self._path(path), True)
        try:
            target.write(bytearray(text.encode("utf-8")))
        finally:
            target.close()

    def rename(self, source: str, target: str) -> bool:
        """Move ``source`` to ``target``; atomic on HDFS and local file systems."""
        return bool(self._fs(source).rename(self._path(source), self._path(target)))

    def remove_staged(self, path: str) -> None:
        """Remove a staging folder created by this process in the same run."""
        self._fs(path).delete(self._path(path), True)
