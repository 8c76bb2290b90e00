"""Tables that are kept as the batches that came in, one row per key on reading.

Every batch is a partition ``batch=<id>`` of Parquet files. Writing a batch
again, as a replayed micro-batch does, replaces its partition, and a batch
counts once its write has finished. Which row of a key is current is decided
on reading, by one aggregation.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.relational import latest_per_key
from tallyloom.sources.sinks import matching_paths


class BatchTable:
    """A keyed table stored as batches under ``root``.

    With ``order`` None the row of the newest batch wins per key, as for totals
    that each batch brings up to date. Otherwise the row greatest by ``order``
    and then by its remaining columns wins, whatever batch it came in.
    """

    def __init__(self, spark: SparkSession, root: str, key: list, order: list | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        self.key, self.order = list(key), order and list(order)

    def batch_ids(self) -> list[int]:
        """Ids of the batches whose write has finished, in order."""
        return sorted(int(re.search(r"=(\d+)/_SUCCESS$", path).group(1))
                      for path in matching_paths(self.spark, f"{self.root}/batch=*/_SUCCESS"))

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Store ``df`` as batch ``batch_id``, in place of an earlier one."""
        df.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")

    def append(self, df: DataFrame) -> int:
        """Store ``df`` as the next batch; returns its id."""
        batch_id = max(self.batch_ids(), default=-1) + 1
        self.write(df, batch_id)
        return batch_id

    def rows(self) -> DataFrame | None:
        """All rows of all batches with their ``batch``, or None without any."""
        paths = [f"{self.root}/batch={i}" for i in self.batch_ids()]
        return self.spark.read.option("basePath", self.root).parquet(*paths) if paths else None

    def read(self) -> DataFrame | None:
        """The current row of every key, or None without any batch."""
        rows = self.rows()
        if rows is None:
            return None
        columns = [c for c in rows.columns if c != "batch"]
        payload = [c for c in columns if c not in self.key]
        order = ["batch"] if self.order is None else self.order + [c for c in payload if c not in self.order]
        return latest_per_key(rows, self.key, order, keep=payload).select(*columns)
