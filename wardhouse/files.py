"""Small-file I/O and folder listing on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder identified by a path or URI, which may not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists and is a folder."""
        return self._fs.isDirectory(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """List file and subfolder names in sorted order, without recursing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        return self._fs.exists(self._new_path(self._path, name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._new_path(self._path, name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically via a rename. Return False if it already exists."""
        temp_path = self._new_path(self._path, f".draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._new_path(self._path, name)
        created = not self._fs.exists(target_path) and self._fs.rename(
            temp_path, target_path
        )
        if not created:
            self._fs.delete(temp_path, False)
        return created

    def create_temporary(self, prefix: str) -> str:
        """Create a unique subfolder that is deleted on process exit, and return its URI."""
        temp_path = self._fs.makeQualified(
            self._new_path(self._path, f"{prefix}-{uuid4().hex}")
        )
        self._fs.mkdirs(temp_path)
        self._fs.deleteOnExit(temp_path)
        return temp_path.toString()

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders created by this process."""
        self._fs.delete(self._path, True)
