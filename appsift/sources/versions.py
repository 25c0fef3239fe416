"""Publishing several tables at once, so that readers never see half of a job's output."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from appsift.sources.tables import list_dir


class Versions:
    """Numbered versions of a set of tables under one folder.

    A job takes a version with ``begin``, writes its tables into the folder that this
    returns, and calls ``publish`` last.  Readers take the folder that ``latest``
    names: all tables of the newest published version, or none.  What a failed
    job left stays unpublished and its number is not used again.  Every folder holds its tables as
    ``<name>.parquet``, so any job can read a version as its table folder.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _created(self, *parts: str) -> bool:
        """Create an empty file; false if it exists."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(self.folder, *parts))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).createNewFile(path)

    def _names(self, kind: str) -> list[str]:
        return [n for n in list_dir(self.spark, os.path.join(self.folder, kind)) if n.isdigit()]

    def begin(self) -> str:
        """The folder of a new version, which no other job writes to."""
        number = int(max(self._names("begun"), default="0")) + 1
        while not self._created("begun", f"{number:08d}"):
            number += 1
        return os.path.join(self.folder, "tables", f"{number:08d}")

    def publish(self, version: str) -> None:
        """Make a version from ``begin`` the one that readers take, unless a later one is published."""
        self._created("published", os.path.basename(version))

    def latest(self) -> str | None:
        """The folder of the newest published version, or None."""
        names = self._names("published")
        return os.path.join(self.folder, "tables", max(names)) if names else None
