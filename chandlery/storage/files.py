"""File system operations on any storage that Spark can read: local, HDFS or an object store."""

import json
import re
import uuid
from fnmatch import fnmatchcase
from urllib.parse import quote

from pyspark.sql import SparkSession

# Hexadecimal keys and wide decimals compress poorly with Snappy, the default Parquet codec.
HIGH_COMPRESSION_CODEC = "zstd"


def to_arrow_uri(qualified_path: str) -> str:
    """Convert a qualified Hadoop path to a percent-encoded PyArrow URI, mapping s3a/s3n to s3."""
    return quote(re.sub(r"^s3[an]:", "s3:", qualified_path), safe="/:@")


class Location:
    """A path on a Hadoop-compatible file system, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, such as ``file:/data`` or ``hdfs://host/data``."""
        return self._files.makeQualified(self._path).toString()

    def names(self, pattern: str = "*") -> list[str]:
        """Return sorted entry names matching ``pattern``, or ``[]`` if this is not a directory."""
        if not self._files.isDirectory(self._path):
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if fnmatchcase(name, pattern))

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._files.getContentSummary(self._path).getLength()

    def move_to(self, path: str) -> None:
        """Rename this file or directory to a path that does not exist yet."""
        target = Location(self.spark, path)
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"{self.path} could not be moved to {path}")

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or replace a small UTF-8 file."""
        stream = self._files.create(self._path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def read_json(self) -> dict:
        """Parse a small JSON file, returning an empty dict if the file is missing or empty."""
        return json.loads(self.exists() and self.read_text() or "{}")

    def write_json(self, content: dict) -> None:
        """Create or replace a small JSON file."""
        self.write_text(json.dumps(content))


class ManagedFolder(Location):
    """A new, randomly named directory. This is the only kind of path the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")
        self.make_folder()

    def remove(self) -> None:
        """Recursively delete the directory that this object created."""
        self._files.delete(self._path, True)
