"""A result table that a stream keeps current: a base and the changes since.

Every micro-batch writes the rows it changed to a folder of its own, which is
overwritten if the batch is run again. After a number of batches their
changes are folded into the base, so that reading costs the base and the
recent batches, however long the stream has run.

    changes/epoch=E/batch_id=N   the changes of batch N
    base/epoch=E                 the result of all batches before epoch E
    folded/epoch=E               written last: the base of epoch E is complete

The first batch of an epoch folds the one before, whose batches are all done
by then. Until ``folded`` names the new base, readers use the old base and
changes, and so does the next attempt if folding fails.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FOLD_EVERY = 60


class ChangeLog:
    """The log under ``path``; ``resolve`` turns rows of several batches into the current ones.

    Rows carry ``batch_id``, the batch that wrote them; ``resolve`` keeps it.
    ``fold_every`` is the number of batches of an epoch and must not change
    for a log.
    """

    def __init__(self, path: str, resolve: Callable[[DataFrame], DataFrame], fold_every: int = FOLD_EVERY) -> None:
        self.path, self.resolve, self.fold_every = path, resolve, fold_every

    def _read(self, spark: SparkSession, part: str) -> DataFrame | None:
        try:
            return spark.read.parquet(f"{self.path}/{part}")
        except AnalysisException:  # nothing there yet
            return None

    def epoch(self, spark: SparkSession) -> int:
        """The newest epoch whose base is complete; 0 has none."""
        folded = self._read(spark, "folded")
        return 0 if folded is None else folded.agg(F.max("epoch")).first()[0]

    def _since(self, spark: SparkSession, epoch: int) -> DataFrame | None:
        """The base of an epoch and the changes of its batches."""
        parts = [self._read(spark, f"base/epoch={epoch}"), self._read(spark, f"changes/epoch={epoch}")]
        parts = [part for part in parts if part is not None]
        return parts[0].unionByName(parts[-1]) if len(parts) == 2 else parts[0] if parts else None

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Store the changes of a batch; for ``foreachBatch``."""
        spark, epoch = batch.sparkSession, batch_id // self.fold_every
        if batch_id % self.fold_every == 0:
            for done in range(self.epoch(spark), epoch):
                earlier = self._since(spark, done)
                if earlier is not None:
                    self.resolve(earlier).write.mode("overwrite").parquet(f"{self.path}/base/epoch={done + 1}")
                spark.range(1).write.mode("overwrite").parquet(f"{self.path}/folded/epoch={done + 1}")
        batch.write.mode("overwrite").parquet(f"{self.path}/changes/epoch={epoch}/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The current rows."""
        return self.resolve(self._since(spark, self.epoch(spark)))
