"""Small-file and folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession

# Parquet compression codec for the store. Its files are long-lived, so size is the priority.
STORE_CODEC = "zstd"


class StoragePath:
    """A path on HDFS, an object store or a mounted disk, resolved with Spark's Hadoop config."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a folder."""
        return self._fs.isDirectory(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it is not a folder."""
        entries = self._fs.listStatus(self._path) if self.is_folder() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def last_child(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob pattern, or None."""
        matches = self._fs.globStatus(self._path.suffix(f"/{pattern}"))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file. Raise ``FileExistsError`` if it already exists."""
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Atomically create a small file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f".{uuid4().hex}.pending")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(str(self))


class ManagedFolder(StoragePath):
    """A folder with a unique random name. This is the only kind of path the library deletes.

    An instance cannot be created for an existing path, so only the run that created the folder
    can delete it.
    """

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.name = f"{label}-{uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Create the folder and mark it for deletion when the application exits."""
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)
