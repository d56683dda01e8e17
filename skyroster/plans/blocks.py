"""Cutting an ordered log of files into blocks of bounded size.

All-or-nothing files applied in order form a sequential fold: whether a file
is accepted depends on which earlier files were.  Everything that does not
depend on that (parsing, per-line faults, lookups of stored state) is
computed for all lines at once by ordinary Spark jobs.  What remains is
resolved block by block: a block is a run of whole files, in batch order,
holding at most about ``budget`` lines, and is folded in one task from the
state left by the blocks before it.

Block boundaries are batch ids at evenly spaced quantiles of the line table,
found with ``approxQuantile`` (a distributed sketch), so no window over all
files is needed.  A file always stays inside one block.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default block size in lines: large enough to amortise one Spark job per
# block, small enough for one task's memory.
DEFAULT_BUDGET = 2_000_000


def block_bounds(lines: DataFrame, budget: int = DEFAULT_BUDGET) -> list[int]:
    """Batch ids that split the lines into blocks of about ``budget`` lines."""
    total = lines.count()
    k = max(1, math.ceil(total / max(budget, 1)))
    if k == 1:
        return []
    probs = [i / k for i in range(1, k)]
    return sorted(set(int(b) for b in lines.approxQuantile("batch_id", probs, 1.0 / (4 * k))))


def block_of(batch: Column, bounds: list[int]) -> Column:
    """The block that a file lies in: the number of bounds below it."""
    if not bounds:
        return F.lit(0)
    marks = F.array(*[F.lit(b).cast("bigint") for b in bounds])
    return F.size(F.filter(marks, lambda x: x < batch))


def assign_blocks(lines: DataFrame, budget: int = DEFAULT_BUDGET,
                  bounds: list[int] | None = None) -> tuple[DataFrame, list[int]]:
    """Add ``block_id`` (0-based, in batch order); also return the block ids in use.

    A block holds the files with ``bounds[b-1] < batch_id <= bounds[b]``.
    """
    if bounds is None:
        bounds = block_bounds(lines, budget)
    out = lines.withColumn("block_id", block_of(F.col("batch_id"), bounds).cast("int"))
    return out, list(range(len(bounds) + 1))
