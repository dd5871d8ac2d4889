"""Removal of folders that a job wrote itself and no longer needs."""

from __future__ import annotations

from pyspark.sql import SparkSession


class OwnFolders:
    """The folders that one job has written. Only these can be removed, so no other data is ever at risk."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: set[str] = set()

    def made(self, path: str) -> str:
        """Remember a new folder that this job writes."""
        self._made.add(path)
        return path

    def remove(self, path: str) -> bool:
        """Delete a folder of this job with all it holds; any other path is left alone."""
        if path not in self._made:
            return False
        target = self._spark._jvm.org.apache.hadoop.fs.Path(path)
        gone = target.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(target, True)
        self._made.discard(path)
        return gone
