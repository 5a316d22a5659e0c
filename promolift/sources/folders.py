"""Directory operations on any file system that Spark supports, using Hadoop's FileSystem API."""

from pyspark.sql import SparkSession


class HadoopDirectory:
    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._api = spark._jvm.org.apache.hadoop.fs
        self._root = self._api.Path(self.location)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def create_until_exit(self) -> None:
        """Create the directory, which must not already exist, and mark it for deletion on application exit."""
        if self._files.exists(self._root):
            raise FileExistsError(self.location)
        self.create()
        self._files.deleteOnExit(self._root)

    def remove(self) -> None:
        """Delete the directory recursively. Only use this on a directory that the caller created in this run."""
        self._files.delete(self._root, True)

    def names(self, pattern: str) -> list[str]:
        """Return the entry names that match a glob pattern, or an empty list if the directory does not exist."""
        if not self._files.exists(self._root):
            return []
        entries = self._files.listStatus(self._root, self._api.GlobFilter(pattern))
        return [entry.getPath().getName() for entry in entries]

    def size(self, name: str) -> int:
        """Return the total size in bytes of a file or subdirectory."""
        return self._files.getContentSummary(
            self._api.Path(self._root, name)
        ).getLength()

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small file, or None if it does not exist."""
        path = self._api.Path(self._root, name)
        if not self._files.exists(path):
            return None
        stream = self._files.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_path = self._api.Path(self._root, f"{name}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._api.Path(self._root, name)):
            raise OSError(f"Could not create {self.location}/{name}")
