"""File and directory operations using the Hadoop FileSystem API, so they work on any storage Spark can read.

On a locally mounted file system, per-file operations bypass Hadoop to avoid JVM round trips.
"""

import os
import re
import shutil
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, closing, contextmanager, suppress

from pyspark.sql import DataFrame, SparkSession

from scalehouse.runtime import new_scratch_dir, get_checkpoint_dir


def literal_path(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def materialise_as_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to shared scratch space and read it back.

    Unlike a checkpoint, the result supports column pruning and predicate pushdown.
    """
    path = new_scratch_dir(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))


class Storage:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._path(root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._is_mounted = self._file_system.getUri().getScheme() == "file"

    @classmethod
    def temporary_folder(cls, spark: SparkSession) -> AbstractContextManager[str]:
        """Create a temporary directory under the shared checkpoint directory and delete it on exit."""
        return cls(spark, get_checkpoint_dir(spark)).new_folder_in(
            get_checkpoint_dir(spark)
        )

    @contextmanager
    def new_folder_in(self, parent: str, keep_if: str | None = None) -> Iterator[str]:
        """Create a temporary directory in ``parent``. Delete it on exit unless it contains the file ``keep_if``."""
        temp_dir = f"{parent.rstrip('/')}/{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        try:
            yield temp_dir
        finally:
            if not (keep_if and self.exists(f"{temp_dir}/{keep_if}")):
                self._file_system.delete(self._path(temp_dir), True)

    def absolute(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._file_system.makeQualified(self._path(path)).toString()

    def names(self, directory: str) -> list[str]:
        """List the file and subdirectory names in ``directory``, or return an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        if (local_path := self.mounted(directory)) and os.path.isdir(local_path):
            return [
                name
                for name in os.listdir(local_path)
                if not (name.startswith(".") and name.endswith(".crc"))
            ]
        return [
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path(directory))
        ]

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        local_path = self.mounted(path)
        return (
            os.path.exists(local_path)
            if local_path
            else self._file_system.exists(self._path(path))
        )

    def make_folder(self, directory: str) -> None:
        """Create ``directory`` and its parents if they do not exist."""
        if not self.exists(directory):
            self._file_system.mkdirs(self._path(directory))

    def read(self, path: str) -> bytes:
        """Read a small file into memory."""
        with closing(self._file_system.open(self._path(path))) as stream:
            return stream.readAllBytes()

    def write(self, path: str, content: bytes) -> None:
        """Write a small file. Fails if the file already exists."""
        with closing(self._file_system.create(self._path(path), False)) as stream:
            stream.write(content)

    def move(self, source: str, target: str) -> None:
        """Move a file or directory to ``target``, which must not already exist."""
        local_source = self.mounted(source)
        local_target = self.mounted(target)
        if local_source and local_target:
            if os.path.lexists(local_target):
                raise FileExistsError(f"Could not move {source} to {target}.")
            shutil.move(local_source, local_target)
            with suppress(FileNotFoundError):
                shutil.move(_checksum_file(local_source), _checksum_file(local_target))
        elif not self._file_system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}.")

    def move_contents(self, source: str, target: str) -> None:
        """Recursively move data files from ``source`` into ``target``, preserving relative paths and existing files."""
        self.make_folder(target)
        local_source = self.mounted(source)
        local_target = self.mounted(target)
        if local_source and local_target and os.path.isdir(local_source):
            self._move_mounted_contents(local_source, local_target)
            return
        for name in self.names(source):
            if not name.startswith(("_", ".")):
                move = (
                    self.move_contents if self.exists(f"{target}/{name}") else self.move
                )
                move(f"{source}/{name}", f"{target}/{name}")

    def _move_mounted_contents(self, source: str, target: str) -> None:
        """Merge the local directory ``source`` into ``target``.

        All cores are idle while this runs, so each directory is listed just once to decide what to merge or move.
        """
        existing_names = set(os.listdir(target))
        for name in os.listdir(source):
            if not name.startswith(("_", ".")):
                move = (
                    self._move_mounted_contents if name in existing_names else self.move
                )
                move(f"{source}/{name}", f"{target}/{name}")

    def mounted(self, path: str) -> str | None:
        """Return the local OS path for ``path``, or ``None`` if it is not unambiguously a local path."""
        match = re.fullmatch(r"(?:file:(?://)?)?(/(?!/)[ -~]*)", path)
        return match[1] if match and self._is_mounted and "/.." not in path else None


def _checksum_file(path: str) -> str:
    """Return the path of Hadoop's ``.crc`` checksum file for a local file."""
    directory, name = os.path.split(path)
    return f"{directory}/.{name}.crc"
