"""Tables and outputs that are replaced in one step.

A stored folder holds version folders and a numbered list of releases, each a
small file that names one version. A write goes to a new version; only when it
is whole does its release appear, by a rename. Readers take the version of the
newest release, so they find the former contents until then, and a failed write
changes nothing. Former versions stay where they are: a reader may still be
using them, and removing them is up to the owner of the folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loanbook.session import join_path, output_root, version_name

RELEASES = "_releases"


class ReplacedMeanwhile(RuntimeError):
    """Another writer released a version after this one began."""


class StoredFolder:
    """Contents under ``path``, which is a folder that every executor can reach."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _newest(self) -> tuple[int, str | None]:
        """Number and path of the newest release; 0 and None before the first."""
        folder = self._path(join_path(self.path, RELEASES))
        if not self._files.exists(folder):
            return 0, None
        names = [s.getPath().getName() for s in self._files.listStatus(folder)]
        number = max((int(n) for n in names if n.isdigit()), default=0)
        return number, join_path(join_path(self.path, RELEASES), f"{number:012d}") if number else None

    def current(self) -> str | None:
        """The version folder that readers should take, or None."""
        _, release = self._newest()
        return join_path(self.path, self.spark.read.text(release).first()[0]) if release else None

    def replace(self, write: Callable[[str], None]) -> str:
        """Let ``write`` fill a new version folder, then release it; returns the
        folder. Raises :class:`ReplacedMeanwhile`, and leaves the contents as
        they are, if another version was released since this call began."""
        before, _ = self._newest()
        name = version_name()
        write(join_path(self.path, name))
        folder = join_path(self.path, RELEASES)
        draft = self._path(join_path(folder, f".{uuid.uuid4().hex}"))
        out = self._files.create(draft, False)
        out.write(name.encode())
        out.close()
        release = self._path(join_path(folder, f"{before + 1:012d}"))
        if self._files.exists(release) or not self._files.rename(draft, release):
            self._files.delete(draft, False)
            raise ReplacedMeanwhile(f"{self.path} has a newer version than the one this write started from")
        return join_path(self.path, name)


class StoredTable(StoredFolder):
    """A Parquet table that is replaced in one step."""

    def read(self) -> DataFrame | None:
        version = self.current()
        return self.spark.read.parquet(version) if version else None

    def merge(self, batch: DataFrame, merged: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
        """Replace the table by ``merged(table, batch)``, where a new table is empty."""
        def write(folder: str) -> None:
            table = self.read()
            merged(batch.limit(0) if table is None else table, batch).write.parquet(folder)

        return self.spark.read.parquet(self.replace(write))


def stored_output(spark: SparkSession, name: str) -> StoredFolder:
    """The output ``name`` of the jobs of this installation."""
    return StoredFolder(spark, join_path(output_root(spark), name))
