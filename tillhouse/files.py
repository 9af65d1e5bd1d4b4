"""Directory listings and small marker files on any Hadoop-compatible file system."""

import re
from collections.abc import Iterator
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


class Location:
    """A file or folder, given as a local path or as a URI such as `hdfs://` or `s3a://`."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._path).isFile()

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def files(self) -> Iterator[tuple[str, int]]:
        """Recursively yield the relative path and size of each file at or under this location."""
        for entry in self._fs.listStatus(self._path):
            name = entry.getPath().getName()
            if entry.isDirectory():
                yield from (
                    (f"{name}/{path}", size) for path, size in (self / name).files()
                )
            else:
                yield name, entry.getLen()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = self._path.suffix(".draft")
        stream = self._fs.create(temp_path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path):
            raise OSError(f"Could not create {self.uri}")

    def move_to(self, target: "Location") -> None:
        """Move this file or folder to `target`, which must not already exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not move {self.uri} to {target.uri}")


class OwnedFolder(Location):
    """A folder created by the current run. A run may only delete folders it created."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.uri)
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a `Location.uri` to a PyArrow file system and path.

    Needed because Python workers have no Hadoop client.
    """
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", uri)
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))
