"""Lightweight driver-side file operations on any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A local or remote folder, which need not exist yet. ``uri`` is its fully qualified path."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        path = self._jvm.org.apache.hadoop.fs.Path(str(location))
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._fs.makeQualified(path)
        self.uri: str = self._root.toString()

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted names of a subfolder's non-hidden entries, or an empty list if it does not exist."""
        path = self._path(subfolder)
        if not self._fs.exists(path):
            return []
        names = (status.getPath().getName() for status in self._fs.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._fs.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def make(self, subfolder: str = "") -> None:
        self._fs.mkdirs(self._path(subfolder))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. Raises ``FileExistsError`` instead of overwriting the target."""
        target_path = self._path(target)
        if self._fs.exists(target_path):
            raise FileExistsError(f"{self.uri}/{target}")
        self._fs.mkdirs(target_path.getParent())
        if not self._fs.rename(self._path(source), target_path):
            raise OSError(f"could not move {source} to {target} in {self.uri}")

    def subfolder_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subfolder and return its URI. It is deleted when the application exits."""
        name = f"{prefix}-{uuid4().hex}"
        self.make(name)
        self._fs.deleteOnExit(self._path(name))
        return f"{self.uri}/{name}"

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder and yield its URI. It is deleted when the context exits."""
        name = f"{prefix}-{uuid4().hex}"
        self.make(name)
        try:
            yield f"{self.uri}/{name}"
        finally:
            self._fs.delete(self._path(name), True)

    def _path(self, name: str):
        return self._root.suffix(f"/{name}")
