"""Directory listing and small-file I/O on any file system available to the session."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A wrapper for the Hadoop file system of ``root``. Table data never passes through this class."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def url(self, path: str) -> str:
        """Return ``path`` qualified with the scheme and authority of its file system."""
        return self._fs.makeQualified(self._path(path)).toUri().toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._fs.listStatus(self._path(directory))
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def data_files(self, directory: str) -> list[str]:
        """Return the relative paths of Spark's data files in ``directory`` and its partitions."""
        relative_paths = []
        for name in self.names(directory):
            if "=" in name:
                relative_paths += (
                    f"{name}/{file}" for file in self.data_files(f"{directory}/{name}")
                )
            elif not name.startswith(("_", ".")):
                relative_paths.append(name)
        return relative_paths

    def move(self, source: str, target: str) -> bool:
        """Rename a file or directory to an unused path. Return whether ``source`` existed."""
        if not self.exists(source):
            return False
        target_path = self._path(target)
        self._fs.mkdirs(target_path.getParent())
        if not self._fs.rename(self._path(source), target_path) and self.exists(source):
            raise OSError(f"could not move {source} to {target}")
        return True

    def size(self, path: str) -> int:
        """Return the total size in bytes of the files under ``path``."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def remove(self, path: str) -> None:
        """Delete a directory recursively. Use only on paths created by the current run."""
        self._fs.delete(self._path(path), True)

    def read_json(self, path: str) -> dict:
        stream = self._fs.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, path: str, content: dict) -> None:
        self.create(path, json.dumps(content).encode())

    def create(self, path: str, content: bytes) -> None:
        """Write a new file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(path):
            raise FileExistsError(path)
        if not self._fs.rename(temp_path, self._path(path)):
            raise OSError(f"could not create {path}")
