"""Exact top-k search by inner product: tiled matrix products and merged top lists.

Queries go to the tasks that scan the candidates, in blocks of bounded size.
There, each tile of queries meets each tile of candidates in one matrix product,
of which only the best k per query are kept. Top lists are merged tile by tile
within a task and once more across tasks, so candidates are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import run_folder

TILE = 2048  # vectors in a tile
BLOCK = 16 * TILE  # queries that a task holds at once
BLOCK_NUMBERS = 1 << 24  # and the numbers in their vectors: 128 MB at most
LIST = "query_id bigint, vec_id bigint, score bigint"


def usable(vector: Column) -> Column:
    """Whether a vector is not null and all its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    return F.coalesce(~bad, F.lit(False))


def _tiles(ids: pa.Array, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and whole-number vectors, in tiles of vectors of one length."""
    ids, lengths = np.asarray(ids, np.int64), np.asarray(pc.list_value_length(vectors))
    for length in np.unique(lengths):
        every = np.flatnonzero(lengths == length)
        for i in range(0, len(every), TILE):
            rows = every[i : i + TILE]
            flat = np.asarray(pc.list_flatten(vectors.take(pa.array(rows))), np.float64)
            matrix = np.floor(256 * flat).astype(np.int64).reshape(len(rows), length)
            small = matrix.astype(np.int16)
            yield ids[rows], small if (small == matrix).all() else matrix


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products; in floating point, which is faster, wherever no sum can reach 2**53."""
    top = [float(np.abs(m.astype(np.float64)).max(initial=0)) for m in (a, b)]
    if top[0] * top[1] * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores and their ids; of equal scores, the smaller ids."""
    if len(scores) > k:
        rows = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        ids, scores = ids[rows], scores[rows]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _search(block: Broadcast[list[tuple[np.ndarray, np.ndarray]]], k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def merged(lists: dict[int, tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        size = [len(ids) for ids, _ in lists.values()]
        ids, scores = (np.concatenate([np.zeros(0, np.int64), *(v[i] for v in lists.values())]) for i in (0, 1))
        return pa.RecordBatch.from_pydict({"query_id": np.repeat(np.array(list(lists), np.int64), size), "vec_id": ids, "score": scores})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for own, candidates in _tiles(batch["id"], batch["vector"]):
                for asked, queries in block.value:
                    if queries.shape[1] != candidates.shape[1]:
                        continue
                    for query, scores in zip(asked.tolist(), _product(queries, candidates)):
                        other = own != query
                        found = best(own[other], scores[other], k)
                        if query in lists:
                            found = best(*(np.concatenate(x) for x in zip(found, lists[query])), k)
                        lists[query] = found
        yield merged(lists)

    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, block: int = BLOCK) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id``, ``score``: the ``k`` best rows of ``vectors`` for each query.

    Both inputs have ``id`` (bigint) and ``vector`` (array of numbers), whose
    components x are turned into floor(256 * x). Rows with a null id, a null
    vector or a component that is null or not finite take no part; vectors of
    another length are no candidates, nor is any row with the query's own id.
    Repeated candidates count as often as they occur. If a query id repeats,
    its smallest vector is used. Equal scores are ordered by ``vec_id``.

    Each ``block`` of queries is one pass over the candidates, whose top lists are written to the shared folder.
    """
    spark, at = vectors.sparkSession, run_folder(vectors.sparkSession, "vector_search")
    vectors, queries = (x.select("id", "vector").where(F.col("id").isNotNull() & usable(F.col("vector"))) for x in (vectors, queries))
    queries.groupBy("id").agg(F.min("vector").alias("vector")).write.parquet(f"{at}/queries")
    queries = spark.read.parquet(f"{at}/queries")
    count, numbers = queries.agg(F.count("*"), F.coalesce(F.sum(F.size("vector")), F.lit(0))).first()
    blocks = max(1, math.ceil(count / block), math.ceil(numbers / BLOCK_NUMBERS))
    for number in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).toArrow()
        shared = spark.sparkContext.broadcast(list(_tiles(*(rows[c].combine_chunks() for c in ("id", "vector")))))
        vectors.mapInArrow(_search(shared, k), LIST).write.mode("append").parquet(f"{at}/lists")
        shared.destroy()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return spark.read.parquet(f"{at}/lists").withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
