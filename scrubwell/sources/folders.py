"""File system operations that the DataFrame API lacks, for any Hadoop-compatible storage."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory, identified by the URI that Spark's readers and writers use."""

    uri: str
    _files: Any = field(repr=False, compare=False)
    _path_type: Any = field(repr=False, compare=False)

    @staticmethod
    def of(spark: SparkSession, path: str) -> Location:
        """Resolve ``path`` against the session's default file system."""
        path_cls = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = path_cls(str(path))
        fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        return Location(fs.makeQualified(hadoop_path).toString(), fs, path_cls)

    @cached_property
    def _path(self) -> Any:
        return self._path_type(self.uri)

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    def __truediv__(self, name: str) -> Location:
        return Location(f"{self.uri}/{name}", self._files, self._path_type)

    def fresh_child(self, prefix: str) -> TempLocation:
        """Return a uniquely named location inside this directory."""
        uri = f"{self.uri}/{prefix}-{uuid.uuid4().hex}"
        return TempLocation(uri, self._files, self._path_type)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def entry_count(self) -> int:
        """Return the number of files and subdirectories directly inside this directory."""
        return len(self._files.listStatus(self._path)) if self.exists() else 0

    def entry_names(self) -> list[str]:
        """Return the names of the files and subdirectories directly inside this directory."""
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(target.uri)
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def read_bytes(self) -> bytes:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new small file. Never overwrites an existing file."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())


class TempLocation(Location):
    """A location named randomly by this process. The library never deletes any other kind."""

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self.make_folder()
        self._files.deleteOnExit(self._path)
