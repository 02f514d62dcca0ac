"""File operations that Spark has no API for, on any file system it supports."""

import uuid
from pathlib import Path

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop-compatible file system, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the absolute path with its scheme, in the form Spark uses to report file paths."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files in the folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def matches(self) -> list[str]:
        """Expand the path as a glob pattern and return the fully qualified matches."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path) or ()
        ]

    def is_vacant(self) -> bool:
        """Return whether the path does not exist or is an empty folder."""
        return (
            not self._fs.exists(self._path)
            or not self._fs.listStatusIterator(self._path).hasNext()
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to the file, which must not already exist."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def claim(self, content: bytes) -> bool:
        """Create the file atomically, so readers never see a partial write. Return False if it already exists."""
        suffix = f".{uuid.uuid4().hex}.draft"
        uri = self._fs.makeQualified(self._path).toUri()
        try:
            if uri.getScheme() == "file":
                _link_new_file(Path(uri.getPath()), suffix, content)
            else:
                temp_file = Location(self._spark, self.qualified() + suffix)
                temp_file.write_bytes(content)
                temp_file.rename(self.qualified())
        except FileExistsError:
            if self.exists():
                return False
            raise
        return True

    def rename(self, target: str) -> None:
        """Rename the file or folder to ``target``, which must not already exist."""
        destination = Location(self._spark, target)._path
        if self._fs.exists(destination) or not self._fs.rename(self._path, destination):
            error_type = FileExistsError if self._fs.exists(destination) else OSError
            raise error_type(f"Could not rename {self._path.toString()} to {target}")

    def make_temporary_folder(self) -> "TemporaryFolder":
        """Create the folder, which must not already exist, and register it for deletion when Spark exits."""
        if self._fs.exists(self._path):
            raise FileExistsError(self._path.toString())
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)
        return TemporaryFolder(self)


def _link_new_file(target: Path, temp_suffix: str, content: bytes) -> None:
    """Create ``target`` atomically by hard-linking a temp file. Unlike a local rename, this never overwrites."""
    temp_file = target.with_name(target.name + temp_suffix)
    temp_file.parent.mkdir(parents=True, exist_ok=True)
    temp_file.write_bytes(content)
    try:
        target.hardlink_to(temp_file)
    finally:
        temp_file.unlink()


class TemporaryFolder:
    """A temporary folder created by this process. The library never deletes any other kind of folder."""

    def __init__(self, location: Location) -> None:
        self._location = location
        self.path = location.qualified()

    def remove(self) -> None:
        fs = self._location._fs
        path = self._location._path
        fs.cancelDeleteOnExit(path)
        fs.delete(path, True)
