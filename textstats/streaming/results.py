"""Results tables that streaming jobs keep current, batch by batch, exactly once.

A :class:`ResultsTable` is written from ``foreachBatch``. Each micro-batch has a Parquet folder
of its own, ``<path>/batch_id=<n>``, which holds all its rows once its ``_SUCCESS`` marker is
there. A batch that Spark replays after a stop carries the same id and the same rows, and
overwrites its folder. Together with the query's checkpoint this applies every batch once.

Two read forms cover the jobs here:

* :meth:`ResultsTable.latest_per_key` for batches that hold the new values of the keys they
  changed (update output mode);
* :meth:`ResultsTable.latest_snapshot` for tables rewritten whole by each batch (small results
  such as a top list or per-character means).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


class ResultsTable:
    """A results table at ``path`` with rows of ``schema``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def last_committed(self, before: int | None = None) -> int | None:
        """The highest id of a complete batch (below ``before`` when given)."""
        new_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        place = new_path(self.path)
        files = place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(place):
            return None
        names = [status.getPath().getName() for status in files.listStatus(place)]
        ids = sorted((int(n.split("=")[1]) for n in names if n.startswith("batch_id=")), reverse=True)
        return next((i for i in ids if (before is None or i < before)
                     and files.exists(new_path(f"{self._folder(i)}/_SUCCESS"))), None)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch's rows; use as ``foreachBatch(table.write)``.

        Spark only replays its last batch. Later ones in the table are from another query.
        """
        last = self.last_committed()
        if last is not None and last > batch_id:
            raise ValueError(f"{self.path} holds later batches than {batch_id}: "
                             "a query with a new checkpoint needs a new results path")
        batch.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self._folder(batch_id))

    def batch(self, batch_id: int) -> DataFrame:
        """The rows of one batch."""
        return self.spark.read.schema(self.schema).parquet(self._folder(batch_id))

    def latest_snapshot(self) -> DataFrame:
        """The rows written by the last complete batch."""
        last = self.last_committed()
        return self.spark.createDataFrame([], self.schema) if last is None else self.batch(last)

    def latest_per_key(self, keys: Sequence[str]) -> DataFrame:
        """For each key, the row written by the last complete batch that held it."""
        last = self.last_committed()
        if last is None:
            return self.spark.createDataFrame([], self.schema)
        schema = StructType([*self.schema.fields, StructField("batch_id", LongType(), False)])
        rows = self.spark.read.schema(schema).parquet(self.path).where(F.col("batch_id") <= last)
        values = [c for c in self.schema.fieldNames() if c not in keys]
        # Column by column, so that numbers are kept in a hash table; a struct of them would have to be sorted.
        return rows.groupBy(*keys).agg(*[F.max_by(c, "batch_id").alias(c) for c in values])
