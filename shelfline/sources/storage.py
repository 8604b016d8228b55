"""File and directory operations on any file system that Spark can write to."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Storage:
    """Wrapper for the Hadoop file system of ``root``. Handles paths and metadata, not row data."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._files.getFileStatus(self._path(path)).isDirectory()

    def names(self, directory: str, hidden: bool = False) -> list[str]:
        """List sorted entry names, including those Spark ignores only if ``hidden`` is set."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._path(directory))
        )
        return sorted(
            name for name in names if hidden or not name.startswith(("_", "."))
        )

    def files(self, path: str) -> dict[str, str]:
        """Map each visible file at or under ``path`` to a fingerprint of its size and mtime."""
        fingerprints = {}
        pending_paths = [self._path(path)]
        while pending_paths:
            for status in self._files.listStatus(pending_paths.pop()):
                if (entry_path := status.getPath()).getName().startswith(("_", ".")):
                    continue
                if status.isDirectory():
                    pending_paths.append(entry_path)
                else:
                    fingerprints[entry_path.toString()] = (
                        f"{status.getLen()} {status.getModificationTime()}"
                    )
        return fingerprints

    def make_folder(self, directory: str) -> None:
        self._files.mkdirs(self._path(directory))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        destination = self._path(target)
        if self._files.exists(destination):
            raise FileExistsError(target)
        self._files.mkdirs(destination.getParent())
        if not self._files.rename(self._path(source), destination):
            raise OSError(f"Could not move {source} to {target}.")

    def set_modified(self, path: str, epoch_millis: int) -> None:
        """Set the modification time of a file, or of every file under a directory."""
        pending_paths = [self._path(path)]
        while pending_paths:
            for status in self._files.listStatus(pending_paths.pop()):
                if status.isDirectory():
                    pending_paths.append(status.getPath())
                else:
                    self._files.setTimes(status.getPath(), epoch_millis, -1)

    def write_text(self, path: str, text: str) -> None:
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
