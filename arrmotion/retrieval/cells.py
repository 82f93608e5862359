"""Exact k-nearest search that reads only the parts of an index near enough to a query.

The indexed vectors are divided into cells around centres. A query first
searches the cells next to it, which gives k blocks and so a largest distance
that can still matter. Of the other cells it searches those that reach that
close: by the triangle inequality, no member of a cell is nearer than the
cell's centre less its farthest member. The result is that of a full search,
ties included.

Centres are fitted on a bounded sample, but every block is in a cell. A crowded
cell, or one that many queries ask for, is searched in parts of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrmotion.functions.storage import written
from arrmotion.retrieval.search import CANDIDATE_SHARD_ROWS, HIT_SCHEMA, QUERY_BUCKET_ROWS, best_hits, topk_in_block

#: blocks that the centres are fitted on; 64 floats each, so about 5 MB on the driver
SAMPLE_ROWS = 20_000
#: sampled blocks for each centre, while there are few
SAMPLE_ROWS_PER_CELL = 20
#: a query is sent to every cell it searches, at worst to all of them
MOST_CELLS = 64
FIT_STEPS = 8
#: vectors compared with all centres at once
ROWS_AT_ONCE = 1_000


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squares = (rows**2).sum(axis=1)[:, None] - 2 * rows @ centres.T + (centres**2).sum(axis=1)
    return np.sqrt(np.maximum(squares, 0))


def fit_centres(blocks: DataFrame) -> np.ndarray:
    """Centres of the cells, by k-means on the blocks with the smallest hashes."""
    sample = blocks.orderBy(F.xxhash64("block_id"), "block_id").limit(SAMPLE_ROWS).select("vec").toPandas()
    points = np.unique(_matrix(sample["vec"]), axis=0)
    cells = min(MOST_CELLS, max(1, len(points) // SAMPLE_ROWS_PER_CELL))
    centres = points[np.random.default_rng(0).choice(len(points), cells, replace=False)]
    for _ in range(FIT_STEPS):
        nearest = _distances(points, centres).argmin(axis=1)
        for cell in np.unique(nearest):
            centres[cell] = points[nearest == cell].mean(axis=0)
    return centres


def divide(blocks: DataFrame, centres: np.ndarray) -> DataFrame:
    """Every block with its cell and its distance from the centre: (block_id, vec, cell, reach)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[start:start + ROWS_AT_ONCE]
                rows = _matrix(part["vec"])
                cell = _distances(rows, centres).argmin(axis=1)
                reach = np.linalg.norm(rows - centres[cell], axis=1)
                yield pd.DataFrame({"block_id": part["block_id"].to_numpy(), "vec": part["vec"].to_numpy(), "cell": cell, "reach": reach})

    return blocks.select("block_id", "vec").mapInPandas(run, "block_id string, vec array<float>, cell int, reach double")


def visits(queries: DataFrame, centres: np.ndarray, sizes: pd.DataFrame, k: int) -> DataFrame:
    """The cells that each query has to search: (qid, vec, cell).

    ``sizes`` has one row for each cell that holds blocks (cell, members, reach).
    Queries without a ``bound`` get the nearest cells that hold ``k`` blocks
    together; those with one get all others that may hold a block within it.
    """
    cells, members, reach = (sizes[c].to_numpy() for c in ("cell", "members", "reach"))
    used = centres[cells]
    bounded = "bound" in queries.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[start:start + ROWS_AT_ONCE]
                rows = _matrix(part["vec"])
                distance = _distances(rows, used)
                order = distance.argsort(axis=1, kind="stable")
                held_before = members[order].cumsum(axis=1) - members[order]
                wanted = np.empty(distance.shape, dtype=bool)
                np.put_along_axis(wanted, order, held_before < k, axis=1)
                if bounded:
                    # distances carry rounding errors, which must not hide a cell
                    slack = 1e-6 * (1 + np.linalg.norm(rows, axis=1)[:, None] + np.linalg.norm(used, axis=1))
                    too_far = distance - reach - slack > part["bound"].to_numpy()[:, None]
                    wanted = ~wanted & ~too_far
                query, cell = wanted.nonzero()
                yield pd.DataFrame({"qid": part["qid"].to_numpy()[query], "vec": part["vec"].to_numpy()[query], "cell": cells[cell]})

    return queries.mapInPandas(run, "qid string, vec array<float>, cell int")


def _search(visited: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """The best ``k`` blocks of each part of each visited cell."""
    asked = visited.groupBy("cell").agg(F.ceil(F.count("*") / QUERY_BUCKET_ROWS).alias("buckets"))
    held = members.groupBy("cell").agg(F.ceil(F.count("*") / CANDIDATE_SHARD_ROWS).alias("shards"))
    # one row a cell, and at most MOST_CELLS
    parts = F.broadcast(asked.join(held, "cell"))
    keys = ["cell", "bucket", "shard"]
    questions = visited.join(parts, "cell").select(
        "qid", "vec", "cell", F.pmod(F.xxhash64("qid"), "buckets").alias("bucket"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)).alias("shard"),
    )
    blocks = members.join(parts, "cell").select(
        "block_id", "vec", "cell", F.pmod(F.xxhash64("block_id"), "shards").alias("shard"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("buckets") - 1)).alias("bucket"),
    )
    return questions.groupBy(*keys).cogroup(blocks.groupBy(*keys)).applyInPandas(topk_in_block(k), HIT_SCHEMA)


def nearest_in_cells(queries: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest blocks per query, ties by ``block_id``: the rows of ``nearest_blocks``.

    ``queries``: (qid STRING, vec ARRAY<FLOAT>), one row per qid; ``blocks``:
    (block_id STRING, vec ARRAY<FLOAT>). Without blocks the result is empty.
    """
    if blocks.isEmpty():
        return best_hits(queries.sparkSession.createDataFrame([], HIT_SCHEMA), k)
    centres = fit_centres(blocks)
    members = written(divide(blocks, centres), "cells")
    sizes = members.groupBy("cell").agg(F.count("*").alias("members"), F.max("reach").alias("reach")).toPandas()
    near = written(best_hits(_search(written(visits(queries, centres, sizes, k), "visits"), members, k), k), "near")
    bounds = near.groupBy("qid").agg(F.sqrt(F.max("distance")).alias("bound"))
    further = written(visits(queries.join(bounds, "qid"), centres, sizes, k), "visits")
    return best_hits(near.drop("rank").unionByName(_search(further, members, k)), k)
