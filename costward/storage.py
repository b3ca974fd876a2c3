"""File and directory operations on any file system Spark is configured to access."""

import uuid

from pyspark.sql import SparkSession


class Storage:
    """Wraps the Hadoop file system for ``location`` to manage directories and small files."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(location).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return (
            self.exists(path)
            and self._files.getFileStatus(self._path(path)).isDirectory()
        )

    def absolute(self, path: str) -> str:
        return self._files.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return the absolute, percent-encoded URI of ``path``."""
        return self._files.makeQualified(self._path(path)).toUri().toASCIIString()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._files.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self, path: str) -> None:
        if not self._files.mkdirs(self._path(path)):
            raise OSError(f"Could not create {path}")

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(path)
        self._files.deleteOnExit(self._path(path))
        return path

    def remove_temporary_folder(self, path: str) -> None:
        """Delete one of this application's temporary directories now instead of on exit."""
        self._files.cancelDeleteOnExit(self._path(path))
        self._files.delete(self._path(path), True)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist yet."""
        destination = self._path(target)
        if self._files.exists(destination):
            raise FileExistsError(target)
        if not self._files.rename(self._path(source), destination):
            raise OSError(f"Could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file atomically."""
        temp_path = f"{path}.{uuid.uuid4().hex}"
        stream = self._files.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.move(temp_path, path)

    def remember(self, path: str, text: str) -> str:
        """Return the contents of ``path``, first creating it with ``text`` if it does not exist."""
        if not self.exists(path):
            self.write_text(path, text)
        return self.read_text(path)
