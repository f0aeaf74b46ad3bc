"""Keyed tables that a stream merges its updates into.

A table's keys are dealt over a fixed number of slots.  Every batch adds its changes as a small file and rewrites
one slot, the next in turn, from its last state and the changes since.  A key's value is therefore never more than
``slots`` small changes away from its last written state: a batch rewrites ``1 / slots`` of the table, and reading
takes the last ``slots`` batches, however long the table has been kept.

Values must be able to merge in any grouping, as sums, smallest and greatest values do.  A batch that comes again
after a failure is recognised by its number and changes nothing.  Folders older than the last ``slots`` batches
are not read any more and can be removed by a storage rule.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

SLOTS = 16
_SLOT, _BATCH = "_tm_slot", "_tm_batch"


@dataclass(frozen=True)
class MergedTable:
    """A keyed table at ``path``; ``merge`` names the aggregate that merges each value column (``sum``, ``max``, ...)."""

    path: str
    keys: tuple[str, ...]
    merge: dict[str, str]
    slots: int = SLOTS

    def _folder(self, kind: str, batch: int) -> str:
        return f"{self.path.rstrip('/')}/{kind}/{_BATCH}={batch}"

    def latest_batch(self, spark: SparkSession) -> int:
        """Number of the last batch merged completely; -1 for a new table."""
        root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path.rstrip('/')}/states")
        files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(root):
            return -1
        numbers = sorted((int(f.getPath().getName().split("=")[1]) for f in files.listStatus(root)), reverse=True)
        done = (n for n in numbers if files.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
            f"{self._folder('states', n)}/_SUCCESS")))
        return next(done, -1)

    def _merged(self, rows: DataFrame, *more: str) -> DataFrame:
        # An aggregate may widen a column (a sum does); the table keeps the type it began with.
        values = [F.expr(f"{how}(`{name}`)").cast(rows.schema[name].dataType).alias(name) for name, how in self.merge.items()]
        return rows.groupBy(*self.keys, *more).agg(*values)

    def _parts(self, spark: SparkSession, batch: int) -> DataFrame:
        """Last states and later changes of all keys as of ``batch``; a key can have several rows."""
        recent = range(max(0, batch - self.slots + 1), batch + 1)
        read = lambda kind: spark.read.option("basePath", f"{self.path.rstrip('/')}/{kind}").parquet(
            *[self._folder(kind, n) for n in recent])
        # Slot s was written last in the latest batch whose number leaves s.
        since = F.lit(batch) - F.pmod(F.lit(batch) - F.col(_SLOT), F.lit(self.slots))
        return read("states").drop(_BATCH).unionByName(read("changes").where(F.col(_BATCH) > since).drop(_BATCH))

    def read(self, spark: SparkSession, batch: int | None = None) -> DataFrame:
        """The table after ``batch`` (by default the latest, and at most ``slots`` batches back): one row per key."""
        batch = self.latest_batch(spark) if batch is None else batch
        if batch < 0:
            raise ValueError(f"nothing has been merged into {self.path} yet")
        return self._merged(self._parts(spark, batch))

    def upsert(self, updates: DataFrame, batch: int) -> None:
        """Merge the rows of ``updates`` as batch number ``batch`` (0, 1, 2, ...)."""
        spark = updates.sparkSession
        latest = self.latest_batch(spark)
        if batch <= latest:
            return
        if batch != latest + 1:
            raise ValueError(f"batch {batch} cannot follow batch {latest} of {self.path}")
        slot = F.pmod(F.xxhash64(*self.keys), F.lit(self.slots)).cast("int")
        changes = self._merged(updates).withColumn(_SLOT, slot)
        changes.write.mode("overwrite").parquet(self._folder("changes", batch))
        own = spark.read.schema(changes.schema).parquet(self._folder("changes", batch))
        rows = own if latest < 0 else self._parts(spark, latest).unionByName(own)
        self._merged(rows.where(F.col(_SLOT) == batch % self.slots), _SLOT).write.mode("overwrite").parquet(
            self._folder("states", batch))


def start_merging(updates: DataFrame, table: MergedTable, checkpoint: str, trigger: dict | None = None,
                  shape: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Merge every micro-batch of a stream into ``table``.

    The stream holds plain rows, not aggregates: ``shape`` turns those of a micro-batch into the table's columns,
    and rows of one key are merged before anything is written.
    """

    def merge(batch: DataFrame, number: int) -> None:
        table.upsert(shape(batch) if shape else batch, number)

    writer = updates.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return (writer.trigger(**trigger) if trigger else writer).start()
