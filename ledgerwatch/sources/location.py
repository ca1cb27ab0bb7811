"""Path abstraction for any file system accessible to the Spark session."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory accessed through the Hadoop FileSystem API."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.path

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, as required by executor tasks."""
        return self._files.makeQualified(self._path).toString()

    @property
    def parent(self) -> Location:
        """The parent directory."""
        return Location(self.spark, self._path.getParent().toString() or ".")

    def unused_child(self, prefix: str) -> Location:
        """Return a unique path inside this directory."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return sorted entry names, excluding those Spark treats as hidden. Empty if the directory does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        """Create this directory if it does not exist."""
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(text.encode())

    def first_text(self, text: str) -> str:
        """Write ``text`` to a small file if it does not exist, then return the file's contents."""
        if not self.exists():
            with self.publishing() as staging_file:
                staging_file.write_text(text)
        return self.read_text()

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        target.parent.make_folder()
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(
                f"cannot move {self} to {target}; is another job writing there?"
            )

    @contextmanager
    def publishing(self) -> Iterator[Location]:
        """Yield a hidden staging location and rename it to this path on success.

        Readers never see partial output, even if the writer is interrupted.
        """
        staging_location = self.parent.unused_child("_draft")
        yield staging_location
        staging_location.move_to(self)

    def remove_own(self) -> None:
        """Recursively delete this directory. Use only for directories the caller created in the current run."""
        self._files.delete(self._path, True)

    def new_temporary_child(self, prefix: str) -> Location:
        """Create a temporary subdirectory that is deleted when the application exits."""
        temp_dir = self.unused_child(prefix)
        temp_dir.make_folder()
        self._files.deleteOnExit(temp_dir._path)
        return temp_dir
