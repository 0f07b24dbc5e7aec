"""Small-file I/O and directory listing on any file system available to the Spark session."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

# Session config: comma-separated URI schemes that Python tasks access directly through PyArrow.
DIRECT_SCHEMES_KEY = "spark.motorledger.directSchemes"

# Paths created by the current run. The library never deletes any other path.
_owned_paths: set[str] = set()


class HadoopFolder:
    """A directory accessed through Hadoop, using the session's schemes and credentials.

    Attributes:
        path: Fully qualified directory path, including the scheme.
        is_direct: Whether Python tasks can access the files directly; see ``task_filesystem``.
            If false, their I/O goes through Spark's readers and writers.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._to_path(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._fs.makeQualified(hadoop_path).toString()
        scheme, _, local_path = self.path.partition(":")
        self.is_direct = scheme in spark.conf.get(DIRECT_SCHEMES_KEY, "file").split(",")
        self._mounted = Path(local_path) if scheme == "file" else None

    def names(self, rel_path: str = "") -> list[str]:
        """Return a subdirectory's sorted entry names, or an empty list if it does not exist."""
        hadoop_path = self._at(rel_path)
        if not self._fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(hadoop_path)
        )

    def walk(self, rel_path: str = "") -> Iterator[tuple[str, int, int]]:
        """Recursively yield each file's relative path, size and modification time (ms)."""
        entries = self._fs.listStatusIterator(self._at(rel_path))
        while entries.hasNext():
            entry = entries.next()
            path = rel_path + entry.getPath().getName()
            if entry.isDirectory():
                yield from self.walk(f"{path}/")
            else:
                yield path, entry.getLen(), entry.getModificationTime()

    def exists(self, rel_path: str = "") -> bool:
        """Return whether the file or subdirectory exists."""
        return self._fs.exists(self._at(rel_path))

    def uri(self, rel_path: str) -> str:
        """Return the percent-encoded URI of a file."""
        return self._at(rel_path).toUri().toString()

    def move(self, source: str, target: str) -> None:
        """Rename a file or subdirectory. The target must not already exist."""
        self._fs.mkdirs(self._at(target).getParent())
        if self.exists(target) or not self._fs.rename(
            self._at(source), self._at(target)
        ):
            raise OSError(f"cannot move {source} to {target} in {self.path}")

    def link(self, rel_path: str, target: str) -> bool:
        """Atomically point a symlink at a subdirectory; return False if that is unsupported."""
        if self._mounted is None:
            return False
        link = self._mounted / rel_path
        temp_link = self._mounted / f".{uuid.uuid4().hex}"
        link.parent.mkdir(parents=True, exist_ok=True)
        try:
            temp_link.symlink_to(
                os.path.relpath(self._mounted / target, link.parent), True
            )
        except OSError:
            return False
        temp_link.replace(link)
        return True

    def link_target(self, rel_path: str) -> str | None:
        """Return the subdirectory a symlink points to, or None if the path is not a symlink."""
        if self._mounted is None or not (link := self._mounted / rel_path).is_symlink():
            return None
        return os.path.relpath(link.parent / link.readlink(), self._mounted)

    def create_folder(self, rel_path: str) -> None:
        """Create a subdirectory and any missing parents."""
        self._fs.mkdirs(self._at(rel_path))

    def new_name(self, prefix: str) -> str:
        """Generate a unique relative path that this run owns and can therefore ``discard``."""
        rel_path = prefix + uuid.uuid4().hex
        _owned_paths.add(f"{self.path}/{rel_path}")
        return rel_path

    def discard(self, rel_path: str) -> bool:
        """Delete a path only if this run created it with ``new_name`` or ``create_text``."""
        path = f"{self.path}/{rel_path}"
        if path not in _owned_paths:
            return False
        self._fs.delete(self._at(rel_path), True)
        _owned_paths.discard(path)
        return not self.exists(rel_path)

    def read_text(self, rel_path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._at(rel_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_start(self, rel_path: str, length: int) -> bytes:
        """Read up to ``length`` bytes from the start of a file."""
        stream = self._fs.open(self._at(rel_path))
        try:
            return bytes(stream.readNBytes(length))
        finally:
            stream.close()

    def create_text(self, rel_path: str, text: str) -> None:
        """Atomically create a text file; raise ``FileExistsError`` if it already exists."""
        target = self._at(rel_path)
        if self._fs.exists(target):
            raise FileExistsError(target.toString())
        temp_path = self._to_path(target.getParent(), f".{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._fs.rename(temp_path, target):
            raise FileExistsError(target.toString())
        _owned_paths.add(f"{self.path}/{rel_path}")

    def _at(self, rel_path: str):
        return self._to_path(f"{self.path}/{rel_path}")


def task_filesystem(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a ``HadoopFolder.path`` to a PyArrow file system and a path within it.

    Python tasks cannot access Hadoop, so they use Arrow's local, HDFS, S3, GCS or Azure client.
    """
    scheme, _, remainder = path.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), remainder
    authority, _, subpath = remainder.removeprefix("//").partition("/")
    scheme = "s3" if scheme == "s3a" else scheme
    filesystem, root = arrow_fs.FileSystem.from_uri(f"{scheme}://{authority}")
    return filesystem, f"{root.rstrip('/')}/{subpath}"
