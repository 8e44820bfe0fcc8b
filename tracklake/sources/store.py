"""Moving files inside the lake's file system.

A file that is moved is in exactly one place at any time, which makes a move the
step that hands a finished file over, however often a job is cut off and restarted.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


class Store:
    """The Hadoop file system that holds ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        hadoop = spark.sparkContext._jvm.org.apache.hadoop
        self._path = hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Move a file or folder to a name that must be free."""
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def _files(self, path: str) -> list:
        """The status of every file at or under ``path``, folder by folder."""
        found, left = [], [self._path(path)]
        while left:
            for status in self._fs.listStatus(left.pop()):
                if status.isDirectory():
                    left.append(status.getPath())
                else:
                    found.append(status)
        return found

    def data_files(self, folder: str) -> list[str]:
        """Paths inside ``folder``, at any depth, of files whose names start with neither ``_`` nor a dot."""
        root = self._fs.makeQualified(self._path(folder)).toString().rstrip("/") + "/"
        names = [status.getPath().toString()[len(root) :] for status in self._files(folder)]
        return sorted(name for name in names if name.rpartition("/")[2][0] not in "_.")

    def fingerprint(self, path: str) -> str:
        """A name for the present state of a file or folder: its files with their sizes and times."""
        state = [f"{file.getPath()} {file.getLen()} {file.getModificationTime()}" for file in self._files(path)]
        return hashlib.sha256("\n".join(sorted(state)).encode()).hexdigest()[:16]

    def move_data_files(self, source: str, target: str) -> int:
        """Move every data file of ``source`` to the same place inside ``target``; returns how many."""
        made: set[str] = set()
        names = self.data_files(source)
        for name in names:
            folder = f"{target}/{name}".rpartition("/")[0]
            if folder not in made:
                self.make_folder(folder)
                made.add(folder)
            self.move(f"{source}/{name}", f"{target}/{name}")
        return len(names)

    def remove_own_folder(self, path: str) -> None:
        """Remove a folder that the caller itself has made and emptied of data in this run."""
        self._fs.delete(self._path(path), True)
