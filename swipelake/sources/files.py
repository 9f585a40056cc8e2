"""Manage small control files, such as markers and manifests, on Hadoop-compatible file systems."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class LakePath:
    """A path accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.uri = uri
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(uri)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> LakePath:
        return LakePath(self._spark, f"{self.uri}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._fs.mkdirs(self._path)

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or ``[]`` if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size_bytes(self) -> int:
        """Return the size of this file, or the total size of all files in this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def changed_after(self, other: LakePath) -> bool:
        """Return whether this file exists and was modified after ``other``."""
        if not self.exists():
            return False
        status, other_status = (
            path._fs.getFileStatus(path._path) for path in (self, other)
        )
        return status.getModificationTime() > other_status.getModificationTime()

    def read_text(self) -> str | None:
        """Return the contents of this file, or None if it is missing."""
        if not self.exists():
            return None
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Create or overwrite this file. Not atomic: a crash can leave it truncated."""
        stream = self._fs.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write UTF-8 text using :meth:`write_bytes`."""
        self.write_bytes(text.encode())

    def publish_text(self, text: str) -> None:
        """Create this file atomically by renaming a temporary file. It must not already exist."""
        temp_file = LakePath(
            self._spark, f"{self._path.getParent().toString()}/_draft-{uuid4().hex}"
        )
        temp_file.write_text(text)
        if self.exists() or not self._fs.rename(temp_file._path, self._path):
            raise FileExistsError(self.uri)


class TempDirectory(LakePath):
    """A new, uniquely named directory, deleted by default when the Spark application exits.

    This is the only type of path that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{label}-{uuid4().hex}")
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def keep(self) -> None:
        """Cancel deletion on exit so that a later run can use the directory for recovery."""
        self._fs.cancelDeleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory now to free space before the application exits."""
        self.keep()
        self._fs.delete(self._path, True)
