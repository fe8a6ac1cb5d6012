"""File utilities for any file system that Spark supports."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

BACKUP_FOLDER = "_earlier"


class Location:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def qualified(self) -> str:
        """The fully qualified path, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this directory that match ``pattern``."""
        statuses = self._files.globStatus(self._new_path(self._path, pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small text file atomically."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._rename(temp_path, self._path)

    def set_aside(self) -> None:
        """Move any existing data at this path to the sibling ``_earlier`` backup directory."""
        if not self.exists():
            return
        backup_dir = self._new_path(self._path.getParent(), BACKUP_FOLDER)
        suffix = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        self._files.mkdirs(backup_dir)
        self._rename(
            self._path, self._new_path(backup_dir, f"{self._path.getName()}-{suffix}")
        )

    def replace_with(self, temp_path: str) -> None:
        """Back up any existing data, then move the staged output to this path."""
        self.set_aside()
        self._rename(self._new_path(temp_path), self._path)

    def delete(self) -> None:
        """Delete the path recursively. Use only on scratch directories created by the caller."""
        self._files.delete(self._path, True)

    def _rename(self, src, dst) -> None:
        if not self._files.rename(src, dst):
            raise OSError(f"cannot rename {src.toString()} to {dst.toString()}")


def result_path(output_dir: str, name: str) -> str:
    """Validate the result ``name`` and return its path under ``output_dir``."""
    if not name or name.startswith((".", "_")) or any(char in name for char in "/\\:"):
        raise ValueError(f"{name!r} cannot name a result")
    return f"{output_dir}/{name}"


@contextmanager
def staging_path(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a temporary path next to ``path`` and delete it on exit."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    try:
        yield temp_path
    finally:
        Location(spark, temp_path).delete()


@contextmanager
def staged_overwrite(spark: SparkSession, output_dir: str, name: str) -> Iterator[str]:
    """Yield a staging path that replaces the result ``name`` only if the block succeeds.

    The previous result stays readable until then, so the new one can be computed from it.
    """
    path = result_path(output_dir, name)
    with staging_path(spark, path) as temp_path:
        yield temp_path
        Location(spark, path).replace_with(temp_path)
