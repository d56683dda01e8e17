"""Feed streams and versioned outputs written from ``foreachBatch``.

Every micro-batch writes its output to a new folder, which counts once Spark has
marked it complete.  A micro-batch that runs again after a failure writes another
folder for the same epoch, of which readers take one; nothing is overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from skyroster import schema
from skyroster.storage import is_folder, list_names, path_exists


def feed_stream(spark: SparkSession, path: str, feed: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of a feed.

    ``path`` is a folder where the feed's Parquet files land; with ``feed``, it
    holds several tables and ``<feed>.parquet`` in it is read, be it one file or a
    folder of part files.
    """
    reader = spark.readStream.schema(schema.FEED)
    if feed and is_folder(spark, f"{path.rstrip('/')}/{feed}.parquet"):
        path = f"{path.rstrip('/')}/{feed}.parquet"
    elif feed:
        reader = reader.option("pathGlobFilter", f"{feed}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


class Versions:
    """Complete outputs of micro-batches under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, ddl: str) -> None:
        self.spark, self.folder, self.ddl = spark, folder.rstrip("/"), ddl

    def write(self, df: DataFrame, epoch: int) -> None:
        df.write.parquet(f"{self.folder}/{epoch:012d}-{uuid.uuid4().hex[:12]}")

    def _paths(self, before: int | None = None) -> list[str]:
        """One complete folder per epoch, in epoch order."""
        by_epoch = {}
        for name in sorted(list_names(self.spark, self.folder)):
            epoch = int(name.split("-")[0])
            if (before is None or epoch < before) and path_exists(self.spark, f"{self.folder}/{name}/_SUCCESS"):
                by_epoch[epoch] = f"{self.folder}/{name}"
        return list(by_epoch.values())

    def _read(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.ddl)
        return reader.parquet(*paths) if paths else self.spark.createDataFrame([], self.ddl)

    def latest(self) -> DataFrame | None:
        """The newest output, or None before the first."""
        paths = self._paths()
        return self._read(paths[-1:]) if paths else None

    def all(self, before: int | None = None) -> DataFrame:
        """The outputs of all epochs, or of those before one."""
        return self._read(self._paths(before))


def run_available(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable via ``checkpoint``)."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
