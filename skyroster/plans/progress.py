"""Durable progress of a block-by-block replay.

A replay that may be stopped and started again keeps, in a folder of its own
on shared storage:

* ``plans/<attempt>``: the block boundaries, so a restart cuts the log into
  exactly the same blocks;
* ``blocks/<b>-<attempt>``: the verdicts of block ``b``.

Files may arrive that committed blocks have passed over.  The replay then starts again
from the first of them, in ``restarts/<n>_<batch>_<attempt>``: a folder like the first one
that also holds the ``known`` verdicts of all earlier files.

Each write goes to a new folder, which counts once Spark has marked it complete;
what a stopped run left half-written is ignored.  A block's verdicts are final
because they depend only on earlier blocks, so of two complete attempts either
will do.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroster.plans.blocks import block_of
from skyroster.storage import list_names, path_exists

VERDICTS_SCHEMA = "batch_id long, accepted boolean, first_bad_line int, rule string"


class StopRequested(RuntimeError):
    """Raised when a run stops on purpose after a number of blocks."""


class Progress:
    """Committed block verdicts of one replay, kept under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.root = self.folder = folder.rstrip("/")
        self.known: DataFrame | None = None
        self.from_batch: int | None = None
        restarts = [name for name in sorted(list_names(spark, f"{self.root}/restarts"))
                    if path_exists(spark, f"{self.root}/restarts/{name}/known/_SUCCESS")]
        if restarts:
            self._enter(restarts[-1])

    def _enter(self, restart: str) -> None:
        self.folder = f"{self.root}/restarts/{restart}"
        self.known = self.spark.read.schema(VERDICTS_SCHEMA).parquet(f"{self.folder}/known")
        self.from_batch = int(restart.split("_")[1])

    def catch_up(self, files: DataFrame) -> tuple[DataFrame | None, int | None]:
        """Verdicts that hold, and the first file to judge after them (both None to judge all).

        ``files`` has the batch_id of every file with lines.
        """
        decided, committed = self.decided(), list(self.committed())
        verdicts = [part for part in (self.known, decided) if part is not None]
        if verdicts:
            decided = reduce(DataFrame.unionByName, verdicts)
            batch = F.col("batch_id")
            bounds = self.bounds(list) if committed else []
            passed = block_of(batch, bounds).isin(committed)
            if self.from_batch is not None:
                passed = passed | (batch < self.from_batch)
            missed = files.filter(passed).join(decided, "batch_id", "left_anti").agg(F.min("batch_id")).first()[0]
            if missed is not None:
                number = len(list_names(self.spark, f"{self.root}/restarts"))
                restart = f"{number:06d}_{missed}_{uuid.uuid4().hex[:12]}"
                decided.filter(batch < missed).write.parquet(f"{self.root}/restarts/{restart}/known")
                self._enter(restart)
        return self.known, self.from_batch

    def _complete(self, kind: str) -> list[str]:
        return [name for name in sorted(list_names(self.spark, f"{self.folder}/{kind}"))
                if path_exists(self.spark, f"{self.folder}/{kind}/{name}/_SUCCESS")]

    def bounds(self, compute) -> list[int]:
        if not self._complete("plans"):
            self.spark.createDataFrame([(b,) for b in compute()], "bound long").coalesce(1).write.parquet(
                f"{self.folder}/plans/{uuid.uuid4().hex}")
        plan = f"{self.folder}/plans/{self._complete('plans')[0]}"
        return [r.bound for r in self.spark.read.schema("bound long").parquet(plan).orderBy("bound").collect()]

    def committed(self) -> dict[int, str]:
        """A complete attempt of each block that has one."""
        return {int(name.split("-")[0]): name for name in self._complete("blocks")}

    def decided(self) -> DataFrame | None:
        attempts = self.committed()
        if not attempts:
            return None
        paths = [f"{self.folder}/blocks/{a}" for a in attempts.values()]
        return self.spark.read.schema(VERDICTS_SCHEMA).parquet(*paths)

    def commit(self, block: int, verdicts: DataFrame) -> DataFrame:
        target = f"{self.folder}/blocks/{block}-{uuid.uuid4().hex[:12]}"
        verdicts.select("batch_id", "accepted", "first_bad_line", "rule").write.parquet(target)
        return self.spark.read.schema(VERDICTS_SCHEMA).parquet(target)


def run_blocks(blocks: list[int], judge, progress: Progress | None = None,
               stop_after: int | None = None, known: DataFrame | None = None) -> DataFrame:
    """Judge blocks in order; ``judge(b, decided)`` returns block ``b``'s verdicts.

    With ``progress``, committed blocks are skipped and each newly judged block
    is committed.  ``stop_after`` stops the run after that many new blocks.
    ``known`` holds verdicts already decided for files before the blocks.
    """
    decided = known
    committed = progress.decided() if progress else None
    if committed is not None:
        decided = committed if known is None else known.unionByName(committed)
    done = set(progress.committed()) if progress else set()
    new = 0
    for b in blocks:
        if b in done:
            continue
        if stop_after is not None and new >= stop_after:
            raise StopRequested(f"stopped before block {b}")
        judged = judge(b, decided)
        judged = progress.commit(b, judged) if progress else judged.checkpoint()
        decided = judged if decided is None else decided.unionByName(judged)
        if not progress:
            decided = decided.checkpoint()
        new += 1
    if decided is None:
        spark = SparkSession.getActiveSession()
        decided = spark.createDataFrame([], VERDICTS_SCHEMA)
    return decided


def final_verdicts(files: DataFrame, decided: DataFrame) -> DataFrame:
    """One verdict per file; files without non-empty lines are accepted.

    A file without a verdict is not accepted.
    """
    return (files.join(decided, "batch_id", "left")
            .select("batch_id", F.coalesce("accepted", F.col("lines") == 0).alias("accepted"),
                    F.col("first_bad_line").cast("int").alias("first_bad_line"),
                    F.col("lines").cast("bigint").alias("lines")))


def rejections(decided: DataFrame) -> DataFrame:
    """Rejected files with their first failing line and the first rule it breaks."""
    return decided.filter(~F.col("accepted")).select(
        "batch_id", F.col("first_bad_line").cast("int").alias("line_no"), "rule")
