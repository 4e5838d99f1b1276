"""File and folder operations on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wraps the Hadoop file system for `root`. Only for metadata and small text files."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of a folder's contents recursively."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted entry names, excluding hidden entries as Spark does."""
        if not self.exists(folder):
            return []
        entries = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder, raising `FileExistsError` if the target exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def remove(self, path: str) -> None:
        """Delete a path recursively. Callers must only pass paths they created in this run."""
        self._fs.delete(self._path(path), True)

    def remove_at_exit(self, path: str) -> None:
        """Like `remove`, but deferred until the application exits."""
        self._fs.deleteOnExit(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, folder: str, name: str, text: str) -> None:
        """Create a text file atomically, raising `FileExistsError` if it already exists."""
        temp_path = f"{folder}/_{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        self.rename(temp_path, f"{folder}/{name}")
