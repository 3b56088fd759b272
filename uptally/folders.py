"""Directory access on any file system available to the session (HDFS, object stores, local disk)."""

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """Hadoop FileSystem wrapper for directory listings and small metadata files, not for table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._files.makeQualified(hadoop_path).toString()
        self._temporary: dict[str, object] = {}

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def entries(self, name: str = ".") -> Iterator[tuple[str, bool]]:
        """Yield ``(name, is_directory)`` lazily, skipping names that Spark treats as hidden."""
        if not self.has(name):
            return
        listing = self._files.listStatusIterator(self._at(name))
        while listing.hasNext():
            status = listing.next()
            entry = status.getPath().getName()
            if not entry.startswith((".", "_")):
                yield entry, status.isDirectory()

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        return [self._relative(status) for status in self._glob(pattern)]

    def last_matching(self, pattern: str) -> str | None:
        matches = self._glob(pattern)
        return self._relative(matches[-1]) if matches else None

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a file, failing if it already exists."""
        stream = self._files.create(self._at(name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        target = self._at(new_name)
        self._files.mkdirs(target.getParent())
        if self.has(new_name) or not self._files.rename(self._at(name), target):
            raise FileExistsError(f"cannot create {self.path}/{new_name}")

    def create_temporary(self, name: str) -> str:
        """Create a subdirectory that is deleted when the application exits, and return its path."""
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name} exists already")
        temp_path = self._temporary[name] = self._at(name)
        self._files.mkdirs(temp_path)
        self._files.deleteOnExit(temp_path)
        return f"{self.path}/{name}"

    def release_older_temporaries(self) -> None:
        """Delete all but the latest subdirectory this instance created with :meth:`create_temporary`."""
        for name in list(self._temporary)[:-1]:
            self._files.delete(self._temporary.pop(name), True)

    def _glob(self, pattern: str) -> Sequence:
        return (
            self._files.globStatus(
                self._path_class(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )

    def _relative(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.path}/")

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")
