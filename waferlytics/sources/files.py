"""Folder and marker file operations on any file system that Spark can write to."""

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A path on a Hadoop-compatible file system. Pass ``str(location)`` to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, child: str) -> "Location":
        child_location = Location(self.spark, f"{self._text}/{child}")
        child_location._file_system = self._file_system
        return child_location

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def parent(self) -> "Location":
        """The parent folder of this path."""
        qualified_path = self._file_system.makeQualified(self._path)
        return Location(self.spark, qualified_path.getParent().toString())

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system.exists(self._path)

    def has(self, pattern: str) -> bool:
        """Return whether any path under this folder matches the glob pattern."""
        return bool(self._file_system.globStatus((self / pattern)._path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match the glob pattern, relative to this folder."""
        depth = pattern.count("/") + 1
        matches = self._file_system.globStatus((self / pattern)._path) or []
        paths = (match.getPath().toString() for match in matches)
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Atomically create a small file, which must not already exist."""
        if not text:
            self._file_system.create(self._path, False).close()
            return
        temp_file = self.parent / f".draft-{uuid.uuid4().hex}"
        stream = self._file_system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def write_once(self, df: DataFrame) -> None:
        """Atomically write the DataFrame as a Parquet folder, unless the folder already exists."""
        if not self.exists():
            with TemporaryFolder(self.parent, ".draft") as temp_dir:
                df.write.parquet(str(temp_dir / "rows"))
                (temp_dir / "rows").move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not already exist."""
        file_system = self._file_system
        destination = target._path
        if file_system.exists(destination):
            raise FileExistsError(str(target))
        if not file_system.exists(destination.getParent()):
            file_system.mkdirs(destination.getParent())
        if not file_system.rename(self._path, destination):
            raise OSError(f"could not move {self} to {target}")


class ManagedFolder(Location):
    """A new, uniquely named folder. The library only ever deletes folders of this type."""

    def __init__(self, parent: Location, label: str):
        super().__init__(parent.spark, f"{parent}/{label}-{uuid.uuid4().hex}")
        self._file_system.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._path, True)


class TemporaryFolder(ManagedFolder):
    """A new folder that is deleted when its ``with`` block or the application exits."""

    def __init__(self, parent: Location, label: str):
        super().__init__(parent, label)
        self._file_system.deleteOnExit(self._path)

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *_) -> None:
        self.remove()
        self._file_system.cancelDeleteOnExit(self._path)
