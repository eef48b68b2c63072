"""Access to small control files through Spark's configured Hadoop file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. Names are relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def uri(self, name: str) -> str:
        return f"{self.root}/{name}"

    def qualified(self) -> str:
        """Return the folder's fully qualified URI, which resolves the same way on every node."""
        uri = self._system.makeQualified(self._path("")).toUri().toASCIIString()
        return uri.replace(":///", ":/", 1)

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._path(name))

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path(""))

    def children(self, name: str = "") -> list[str]:
        """Return the sorted names of a folder's direct children, or ``[]`` if it does not exist."""
        if not self.exists(name):
            return []
        statuses = self._system.listStatus(self._path(name))
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Never overwrites an existing file."""
        if self.exists(name):
            raise FileExistsError(self.uri(name))
        tmp_path = self._path(f"{name}.{uuid.uuid4().hex}.unfinished")
        stream = self._system.create(tmp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._system.rename(tmp_path, self._path(name)):
            raise FileExistsError(self.uri(name))

    def _path(self, name: str):
        return self._hadoop_path(self.uri(name))


class ScratchFolder(Folder):
    """A temporary folder under ``parent``, uniquely named so that only this process uses it."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._system.delete(self._path(""), True)

    def remove_on_exit(self) -> None:
        """Mark the folder for deletion at application exit. The folder must already exist."""
        self._system.deleteOnExit(self._path(""))
