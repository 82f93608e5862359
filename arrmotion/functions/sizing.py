"""Size-checked broadcast joins, and how many tasks a table needs.

A side is broadcast only after measuring it against fixed bounds on rows and
bytes; beyond them the join is left to the planner (sort-merge, or a broadcast
chosen by adaptive execution from the measured shuffle size).
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: row bound for dimension tables joined by broadcast
DIMENSION_BROADCAST_ROWS = 2_000_000
#: bound on the values of a broadcast table, written as text
BROADCAST_BYTES = 64 << 20
#: revenue lines whose month grid one task expands and sorts in memory
LINES_PER_TASK = 200_000
#: fewer lines than this are not worth a task of their own while other cores are idle
LEAST_LINES_PER_TASK = 20_000


def tasks_for(lines: DataFrame) -> int:
    """Number of tasks that keeps each one's share of the month grid small.

    The grid is many times larger than the shuffled sums it is expanded from, so
    partitions sized by these sums would not fit in memory. Tables too small for
    that are spread over the session's cores.
    """
    count, cores = lines.count(), lines.sparkSession.sparkContext.defaultParallelism
    return max(1, math.ceil(count / LINES_PER_TASK), min(cores, math.ceil(count / LEAST_LINES_PER_TASK)))


def bounded_broadcast(df: DataFrame, max_rows: int = DIMENSION_BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows and ``max_bytes`` bytes.

    Measuring stops after ``max_rows + 1`` rows, so checking a large table
    costs at most that many rows read.
    """
    width = reduce(add, [F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) for c in df.columns])
    rows, size = df.limit(max_rows + 1).agg(F.count("*"), F.coalesce(F.sum(width), F.lit(0))).first()
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df
