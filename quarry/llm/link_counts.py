"""Count the similar pairs inside groups of documents, without listing them.

Similar documents are always in the same group, so a group's pairs are all
there is to count. Each set of shingles is stored as its difference to the set
of the group's root: two sets differ just where their differences do, and those
of near copies are short. A large group is cut into pools, and each pair of
pools is one task. The number of pools and their size both grow with the square
root of the group's size. Inside a task, sets close to the common root are
counted by sorting; only those far from it are compared with others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import shingle_sets
from quarry.session import run_folder

POOL = 20_000  # shingles of differences in a group that is not cut
SET_COST = 50  # what comparing a set costs besides its difference, in shingles


def count_similar(differences: list[np.ndarray], size: np.ndarray, copies: np.ndarray, percent: int, cut: int = 0) -> np.ndarray:
    """For each set, the copies of all other sets that have a Jaccard similarity of ``percent`` or more to it.

    Sets are given by their ``size`` and their sorted difference to any common
    set. With ``cut``, only pairs of one of the first ``cut`` sets and a later one count.
    """
    n, side = len(differences), np.arange(len(differences)) < cut
    values, owners = np.unique(np.concatenate(differences), return_counts=True)
    usual = values[2 * owners > n]  # taken out of most differences and put into the others, they leave short lists
    differences = [np.setxor1d(d, usual, assume_unique=True) for d in differences]
    length = np.array([len(d) for d in differences])

    # Two sets differ in no more than both of their differences, so they are similar for sure if their reaches add up to 0 or less.
    reach = (100 + percent) * length - (100 - percent) * size
    out = np.zeros(n, np.int64)
    for own, others in [(side, ~side), (~side, side)] if cut else [(~side, ~side)]:
        order = np.argsort(reach[others])
        total = np.concatenate([[0], np.cumsum(copies[others][order])])
        out[own] = total[np.searchsorted(reach[others][order], -reach[own], "right")]
    if not cut:
        out -= copies * (reach <= 0)  # itself

    # In every other pair, one set reaches above 0: compare each of those with the sets that reach less far.
    _, lists, listed = np.unique(np.concatenate(differences), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), length)[np.argsort(lists, kind="stable")]
    first, start = np.cumsum(listed) - listed, np.cumsum(length) - length
    order = np.argsort(reach, kind="stable")
    for at in range(int(np.searchsorted(reach[order], 0, "right")), n):
        i = order[at]
        others = order[np.searchsorted(reach[order[:at]], -reach[i], "right") : at]
        others = others[side[others] != side[i]] if cut else others
        if not len(others):
            continue
        shared = lists[start[i] : start[i] + length[i]]
        shared = shared[listed[shared] > 1]
        many = listed[shared]
        places = np.repeat(first[shared] - (np.cumsum(many) - many), many) + np.arange(many.sum())
        both = np.bincount(owner[places], minlength=n)[others]
        total = size[i] + size[others]
        twice_shared = total - length[i] - length[others] + 2 * both
        similar = (100 + percent) * twice_shared >= 2 * percent * total
        out[i] += copies[others][similar].sum()
        out[others] += copies[i] * similar
    return out


def _differences(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows come in order of root and part, the root's own text first; ``guest`` marks its repeats in other parts."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, root = None, None
        for batch in batches:
            rows = []
            keys = zip(*(batch[c].to_pylist() for c in ("root", "part", "node", "copies", "guest")))
            for (*now, node, copies, guest), shingles in zip(keys, shingle_sets(batch["text"], width)):
                if now != key:
                    key, root = now, shingles
                if not guest:
                    rows.append((now[0], node, copies, len(shingles), np.setxor1d(root, shingles, assume_unique=True).tobytes()))
            columns = zip(*rows) if rows else [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["root", "node", "copies", "size", "difference"])

    return of


def _counts(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows come in order of root, pair of pools and pool."""

    def count(key: tuple[int, int, int], rows: list[tuple[int, int, int, int, bytes]]) -> pa.RecordBatch:
        pool, node, copies, size, difference = zip(*rows) if rows else [()] * 5
        links = np.zeros(len(rows), np.int64)
        cut = pool.count(key[1]) if rows and key[1] != key[2] else 0
        if len(rows) > 1 and (key[1] == key[2] or 0 < cut < len(rows)):
            links = count_similar([np.frombuffer(d, np.uint64) for d in difference], np.array(size), np.array(copies), percent, cut)
        return pa.RecordBatch.from_arrays([pa.array(node, pa.int64()), pa.array(links)], ["node", "links"])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows = None, []
        for batch in batches:
            keys = zip(*(batch[c].to_pylist() for c in ("root", "low", "high")))
            for now, row in zip(keys, zip(*(batch[c].to_pylist() for c in ("pool", "node", "copies", "size", "difference")))):
                if now != key:
                    if rows:
                        yield count(key, rows)
                    key, rows = now, []
                rows.append(row)
        if rows:
            yield count(key, rows)

    return of


def count_links(members: DataFrame, texts: DataFrame, width: int, percent: int, part: int, pool: int = POOL) -> DataFrame:
    """``node``, ``links``: the documents with other shingles that are similar to those of each node.

    ``members`` has ``node``, ``root``, ``size`` and ``copies`` (documents) of the nodes in groups; ``texts`` has a text of each.
    """
    at = run_folder(members.sparkSession, "link_counts")
    is_root = F.col("node") == F.col("root")
    parts = members.groupBy("root").agg(F.ceil(F.sum("size") / part).cast("int").alias("parts"))
    placed = members.join(parts, "root").withColumn("home", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    everywhere = F.when(is_root, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("home"))
    rows = placed.select("root", "node", "copies", "home", F.explode(everywhere).alias("part")).withColumn("guest", F.col("home") != F.col("part"))
    rows = rows.join(texts, "node").repartition("root", "part").sortWithinPartitions("root", "part", ~is_root)
    rows.mapInArrow(_differences(width), "root bigint, node bigint, copies bigint, size bigint, difference binary").write.parquet(f"{at}/differences")
    sets = members.sparkSession.read.parquet(f"{at}/differences")

    cost = F.sum(F.octet_length("difference") / 8 + SET_COST)
    pools = sets.groupBy("root").agg(F.ceil(F.sqrt(cost / pool)).cast("int").alias("pools"))
    dealt = sets.join(pools, "root").withColumn("pool", F.pmod(F.xxhash64("node", F.lit(1)), F.col("pools")).cast("int"))
    pairs = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pools") - 1)))
    pairs = pairs.withColumns({"low": F.least("pool", "other"), "high": F.greatest("pool", "other")}).drop("pools", "other")
    pairs = pairs.repartition("root", "low", "high").sortWithinPartitions("root", "low", "high", "pool")
    return pairs.mapInArrow(_counts(percent), "node bigint, links bigint").groupBy("node").agg(F.sum("links").alias("links"))
