"""Manage small control files on any file system Spark supports (local, HDFS, object stores)."""

from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for the Hadoop file system of ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()
        self._fs = self._path(location).getFileSystem(self._settings)

    def uri(self, location: str) -> str:
        """Return the fully qualified URI of any location, independent of the working directory."""
        path = self._path(location)
        return path.getFileSystem(self._settings).makeQualified(path).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def children(self, folder: str) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        statuses = (
            self._fs.listStatus(self._path(folder)) if self.exists(folder) else []
        )
        return sorted(status.getPath().getName() for status in statuses)

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last path matching a glob, or None if nothing matches."""
        statuses = self._fs.globStatus(self._path(pattern))
        return statuses[-1].getPath().toString() if statuses else None

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. The path must not already exist."""
        temp_path = self._path(f"{path}.{uuid4().hex}.draft")
        final_path = self._path(path)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(final_path) or not self._fs.rename(temp_path, final_path):
            raise FileExistsError(path)

    def move(self, source: str, target: str) -> None:
        """Move a file or directory. The target must not already exist."""
        self._fs.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"could not move {source} to {target}")

    def change_extension(self, folder: str, old_ext: str, new_ext: str) -> None:
        """Rename the part files in a directory, for writers whose file extension is fixed."""
        for name in self.children(folder):
            if name.endswith(old_ext):
                self.move(
                    f"{folder}/{name}",
                    f"{folder}/{name.removesuffix(old_ext)}{new_ext}",
                )
