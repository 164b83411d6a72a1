"""Versioned tables that micro-batches advance deterministically.

Streams that must revise earlier results (an order moving to another customer,
a later version replacing a status) write their changes as numbered versions:
micro-batch ``b`` reads the versions up to ``b``, writes version ``b + 1``, then a commit
marker. A version holds only what its batch changed, or now and then the whole tables, so
that readers never combine many. Readers only ever see committed versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_MARKER = "_COMMITTED"
# Says that a version holds whole tables, which replace all earlier versions.
_WHOLE = "_WHOLE"


class VersionedTables:
    """A folder of committed versions, each holding one or more named tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _dir(self, version: int) -> str:
        return f"{self.root}/v={version:010d}"

    def path(self, version: int, name: str) -> str:
        return f"{self._dir(version)}/{name}"

    def _folders(self) -> dict:
        """The folder of each version begun, by number."""
        root = self._Path(self.root)
        found = [status.getPath() for status in self._fs.listStatus(root)] if self._fs.exists(root) else []
        return {int(path.getName()[2:]): path for path in found if path.getName().startswith("v=")}

    def committed(self) -> list[int]:
        return sorted(version for version, path in self._folders().items()
                      if self._fs.exists(self._Path(path, _MARKER)))

    def unused(self) -> int:
        """A number above all versions begun, also those whose run failed."""
        return max(self._folders(), default=0) + 1

    def parts(self, upto: int | None = None) -> list[int]:
        """The committed versions that together hold the tables as of version ``upto``."""
        versions = [v for v in self.committed() if upto is None or v <= upto]
        whole = [v for v in versions if self._fs.exists(self._Path(self._dir(v), _WHOLE))]
        return [v for v in versions if not whole or v >= whole[-1]]

    def read_parts(self, versions: list[int], name: str) -> DataFrame:
        return self.spark.read.parquet(*[self.path(version, name) for version in versions])

    def latest(self) -> int | None:
        versions = self.committed()
        return versions[-1] if versions else None

    def read(self, version: int, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(version, name))

    def write(self, df: DataFrame, version: int, name: str) -> DataFrame:
        """Write one table of a version and return it read back from storage."""
        target = self.path(version, name)
        df.write.mode("overwrite").parquet(target)
        return self.spark.read.parquet(target)

    def commit(self, version: int, whole: bool = False) -> None:
        for marker in [_WHOLE, _MARKER] if whole else [_MARKER]:
            self._fs.create(self._Path(self._dir(version), marker), True).close()


def write_updates(df: DataFrame, root: str, batch_id: int) -> None:
    """Store one micro-batch's updated rows under ``root/batch=<id>``.

    Replaying a batch overwrites its own folder, so the log never holds a batch
    twice.
    """
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch={batch_id}")


def read_latest_updates(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """Per key, the row from the newest batch that updated it."""
    from orderlens.operators.dedupe import latest_per_key

    return latest_per_key(spark.read.parquet(root), keys, "batch").drop("batch")
