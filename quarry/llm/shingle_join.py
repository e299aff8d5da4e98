"""Exact n-gram Jaccard self-join of whole documents.

Documents with the same set of word shingles are one node. Nodes that are
similar enough share at least one of their rarest shingles (as many as may
differ, and one more), so only those are put into inverted lists. The nodes of
a list whose sizes are close enough join the block of the smallest of them. Inside a block, every similar
pair is found by T-occurrence search: each node's short inverted lists are
merged and its long ones are only probed for the nodes that the merge has left
(DivideSkip). Nodes that are linked already are not compared again.

A large block is cut into parts, each with the smallest node of the block. What
is linked to that node in its part needs no further search; the rest is
compared with all parts. So no link between groups is lost and no task gets
more than a bounded number of shingles (or one document). The links inside the
groups that this finds are counted afterwards, over all pairs.

Shingles and nodes are known by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.components import components
from quarry.llm.groups import is_marked
from quarry.llm.link_counts import count_links
from quarry.llm.words import mix, shingle_sets
from quarry.session import run_folder, unique_name
from quarry.sinks import drop_tables

RARITY_BUCKETS = 1 << 18  # counters that tell frequent shingles from rare ones
PART = 100_000  # shingles that a part of a block holds
BINS = 256  # numbers in the sketch of a set
WANTED_BITS = 1 << 25  # of the map of nodes whose texts are needed: 4 MB, whatever the corpus
ROWS = 500  # texts whose sets a task holds at once
SKETCHED = 2000  # nodes of the largest block that sketches are compared in
_U = np.uint64


def _node(shingles: np.ndarray) -> int | None:
    """One number for a set of shingles; None for the empty set."""
    if not len(shingles):
        return None
    return int(mix(np.sum(mix(shingles ^ _U(0x9E3779B97F4A7C15)), keepdims=True) + _U(len(shingles))).view(np.int64)[0])


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """Shingles per bin. Two sets share at most the sum of the smaller counts."""
    counts = np.bincount((shingles >> _U(56)).astype(np.int64), minlength=BINS)
    return (counts if counts.max() < 1 << 16 else np.full(BINS, (1 << 16) - 1)).astype(np.uint16)


def shingle_node(text: Column | str, width: int) -> Column:
    """``node`` (the same number for the same set of shingles; null for none), ``n_shingles`` and ``sketch`` of a text."""

    @F.arrow_udf("struct<node: bigint, n_shingles: bigint, sketch: binary>")
    def of_batch(texts: pa.Array) -> pa.Array:
        rows = [(_node(s), len(s), _sketch(s).tobytes()) for s in shingle_sets(texts, width)]
        columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.binary()))]
        return pa.StructArray.from_arrays(columns, ["node", "n_shingles", "sketch"])

    return of_batch(text)


def _rarity(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(RARITY_BUCKETS, np.int64)
        for batch in batches:
            for shingles in shingle_sets(batch["text"], width):
                np.add.at(counts, (shingles & _U(RARITY_BUCKETS - 1)).astype(np.int64), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], ["bucket", "count"])

    return of


def _in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, a few at a time: the sets of a whole batch take more memory than its texts."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


def _distinct_texts(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, list[int], list[int], list[np.ndarray]]]:
    """Rows of parts of each batch whose set of shingles is new to this task, with their nodes and sets."""
    seen: set[int] = set()
    for batch in _in_parts(batches):
        rows, nodes, sets = [], [], []
        for i, shingles in enumerate(shingle_sets(batch["text"], width)):
            node = _node(shingles)
            if node is not None and node not in seen:
                seen.add(node)
                rows.append(i)
                nodes.append(node)
                sets.append(shingles)
        yield batch, rows, nodes, sets


def _postings(width: int, percent: int, rarity) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = rarity.value
        for _, _, nodes, sets in _distinct_texts(batches, width):
            if not sets:
                continue
            rare = []
            for s in sets:
                keep = len(s) - -(-percent * len(s) // 100) + 1
                rare.append(s[np.lexsort((s, counts[(s & _U(RARITY_BUCKETS - 1)).astype(np.int64)]))[:keep]])
            kept = [len(r) for r in rare]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate(rare).view(np.int64)),
                    pa.array(np.repeat(np.array(nodes, np.int64), kept)),
                    pa.array(np.repeat(np.array([len(s) for s in sets], np.int32), kept)),
                ],
                ["shingle", "node", "size"],
            )

    return of


def _wanted(nodes: DataFrame) -> np.ndarray:
    """A bit for each hash place that some ``node`` takes; other nodes may share it."""
    place = F.col("node").bitwiseAND(F.lit(WANTED_BITS - 1))
    words = (
        nodes.select(F.shiftright(place, 6).alias("word"), F.expr("shiftleft(1L, cast(node & 63 AS int))").alias("bit"))
        .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    )
    out = np.zeros(WANTED_BITS // 64, np.int64)
    out[np.asarray(words["word"])] = np.asarray(words["bits"])
    return out


def _texts(width: int, wanted) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = wanted.value
        for batch, rows, nodes, _ in _distinct_texts(batches, width):
            rows, nodes = np.array(rows, np.int64), np.array(nodes, np.int64)
            needed = (bits[(nodes & (WANTED_BITS - 1)) >> 6] >> (nodes & 63)) & 1 == 1
            rows, nodes = rows[needed], nodes[needed]
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), batch["text"].take(pa.array(rows, pa.int64()))], ["node", "text"])

    return of


def link_sets(sets: list[np.ndarray], percent: int) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links that join all sets with a Jaccard similarity of ``percent`` or more, and the group of each set.

    Sets are sorted and distinct. Pairs that other links join already are left out.
    """
    group, links = np.arange(len(sets)), []
    size = np.array([len(s) for s in sets])
    owner = np.repeat(group, size)
    every = np.concatenate(sets)
    order = np.argsort(every, kind="stable")
    owner, every = owner[order], every[order]
    first = np.flatnonzero(np.r_[True, every[1:] != every[:-1]])
    length, values = np.diff(np.r_[first, len(every)]), every[first]
    for i, own in enumerate(sets):
        if (group == group[0]).all():
            break
        lists = np.searchsorted(values, own)
        shared = length[lists] > 1
        least = -(-percent * len(own) // 100)  # overlap with any similar set
        if shared.sum() < least:
            continue
        lists, own = lists[shared], own[shared]
        by_length = np.argsort(length[lists], kind="stable")
        cut = len(own) - (least - 1)
        short, long = lists[by_length[:cut]], own[by_length[cut:]]
        n = length[short]
        places = np.repeat(first[short] - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
        merged = np.bincount(owner[places], minlength=len(sets))
        for j in np.flatnonzero((merged > 0) & (group != group[i])).tolist():
            if group[j] == group[i]:
                continue
            at = np.searchsorted(sets[j], long)
            overlap = merged[j] + int((sets[j][np.minimum(at, size[j] - 1)] == long).sum())
            if 100 * overlap >= percent * (size[i] + size[j] - overlap):
                links.append((i, j))
                group[group == group[j]] = group[i]
    return links, group


def _promising(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Of rows in order of block, those whose sketch allows a similar set in the same block."""

    def keep(rows: list[tuple[int, int, int, bytes]]) -> list[tuple[int, int, int]]:
        size = np.array([r[2] for r in rows])
        sketch = np.frombuffer(b"".join(r[3] for r in rows), np.uint16).reshape(-1, BINS)
        full = (sketch == (1 << 16) - 1).all(1)  # sets too large to be counted: two of them may share anything
        kept = np.zeros(len(rows), bool)
        for i in range(len(rows) - 1):
            most = np.minimum(sketch[i], sketch[i + 1 :]).sum(1, dtype=np.int64)
            close = (100 + percent) * most >= percent * (size[i] + size[i + 1 :])
            close |= full[i] & full[i + 1 :]
            kept[i] |= close.any()
            kept[i + 1 :] |= close
        return [r[:3] for r, k in zip(rows, kept) if k]

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: list[tuple[int, int, int, bytes]] = []
        for batch in batches:
            kept = []
            for row in zip(*(batch[c].to_pylist() for c in ("block", "node", "size", "sketch"))):
                if block and row[0] != block[0][0]:
                    kept += keep(block)
                    block = []
                block.append(row)
            yield _members(kept)
        yield _members(keep(block) if block else [])

    return of


def _members(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
    block, node, size = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(block, pa.int64()), pa.array(node, pa.int64()), pa.array(size, pa.int32())], ["block", "node", "size"])


def _search_blocks(width: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows come in order of block, part and pool. Links have ``linked`` true; false marks nodes not linked to their block's."""

    def search(key: tuple[int, int, int, bool], nodes: list[int], texts: list[str]) -> list[tuple[int, int, bool]]:
        links, group = link_sets(list(shingle_sets(pa.array(texts, pa.large_string()), width)), percent)
        found = [(nodes[i], nodes[j], True) for i, j in links]
        if key[3]:
            found += [(key[0], n, False) for n, g in zip(nodes, group) if g != group[nodes.index(key[0])]]
        return found

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, nodes, texts, found = None, [], [], []
        for batch in batches:
            keys = zip(*(batch[c].to_pylist() for c in ("block", "part", "pool", "cut")))
            for now, node, text in zip(keys, batch["node"].to_pylist(), batch["text"]):
                if now != key:
                    if len(nodes) > 1:
                        found += search(key, nodes, texts)
                    key, nodes, texts = now, [], []
                if not nodes or nodes[-1] != node:
                    nodes.append(node)
                    texts.append(text.as_py())
            yield _links(found)
            found = []
        if len(nodes) > 1:
            yield _links(search(key, nodes, texts))

    return of


def _links(found: list[tuple[int, int, bool]]) -> pa.RecordBatch:
    a, b, linked = zip(*found) if found else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(linked, pa.bool_())], ["a", "b", "linked"])


def _write(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.parquet(path)


def _write_by_node(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` in buckets by ``node``, so that joins by node read it where it lies.

    Only a catalog table can have buckets; its entry is dropped at once, the files stay.
    """
    name = unique_name("by_node")
    buckets = spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None) or spark.conf.get("spark.sql.shuffle.partitions")
    df.write.bucketBy(int(buckets), "node").option("path", path).saveAsTable(name, format="parquet")
    stored = spark.table(name)
    drop_tables(spark, [name])
    return stored


def similar_links(docs: DataFrame, nodes: DataFrame, width: int, percent: int, part: int = PART) -> tuple[DataFrame, DataFrame]:
    """Links ``a``, ``b`` that join all similar nodes (not every pair of a group), and ``node``, ``text`` of these nodes and some more.

    ``nodes`` has their sketches.
    """
    spark, at, texts = docs.sparkSession, run_folder(docs.sparkSession, "shingle_links"), docs.select("text")
    counted = texts.mapInArrow(_rarity(width), "bucket int, count bigint").groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    rarity = np.zeros(RARITY_BUCKETS, np.int64)
    rarity[np.asarray(counted["bucket"])] = np.asarray(counted["count"])
    shared = spark.sparkContext.broadcast(rarity)
    postings = texts.mapInArrow(_postings(width, percent, shared), "shingle bigint, node bigint, size int")
    # sets of very different size cannot be similar: each list is cut where sizes jump
    by_size = Window.partitionBy("shingle").orderBy("size", "node")
    jump = F.when(F.lag("size").over(by_size) * 100 < F.col("size") * percent, 1).otherwise(0)
    same = Window.partitionBy("shingle", "run")
    members = _write(
        spark,
        postings.withColumn("jump", jump).withColumn("run", F.sum("jump").over(by_size))
        .select("node", "size", F.min("node").over(same).alias("block"), F.max("node").over(same).alias("_last"))
        .where("block <> _last").select("block", "node", "size").distinct(),
        f"{at}/listed",
    )
    # most neighbours in a list share a passage only: sketches rule them out before any text is moved
    large = members.groupBy("block").count().where(F.col("count") > SKETCHED).select("block")
    sketched = members.join(large, "block", "left_anti").join(nodes.select("node", "sketch").dropDuplicates(["node"]), "node")
    promising = sketched.repartition("block").sortWithinPartitions("block").mapInArrow(_promising(percent), "block bigint, node bigint, size int")
    members = _write(spark, promising.union(members.join(large, "block", "left_semi").select("block", "node", "size")), f"{at}/members")
    wanted = spark.sparkContext.broadcast(_wanted(members))
    known = texts.mapInArrow(_texts(width, wanted), "node bigint, text string").join(members.select("node").distinct(), "node", "left_semi")
    known = _write_by_node(spark, known.dropDuplicates(["node"]), f"{at}/texts")  # three steps join these texts

    members = members.join(members.groupBy("block").agg(F.min("node").alias("head")), "block").select(F.col("head").alias("block"), "node", "size").distinct()
    parts = members.groupBy("block").agg(F.ceil(F.sum("size") / part).cast("int").alias("parts")).where("parts > 1")
    placed = (
        members.join(parts, "block", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    )
    everywhere = F.when(F.col("node") == F.col("block"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("part"))
    first = placed.select("block", "node", F.explode(everywhere).alias("part"), F.lit(0).alias("pool"), (F.col("parts") > 1).alias("cut"))

    def search(rows: DataFrame, name: str) -> DataFrame:
        blocks = rows.join(known, "node").repartition("block", "part", "pool").sortWithinPartitions("block", "part", "pool", "node")
        return _write(spark, blocks.mapInArrow(_search_blocks(width, percent), "a bigint, b bigint, linked boolean"), f"{at}/{name}")

    found = search(first, "first")
    loose = found.where("NOT linked").select(F.col("a").alias("block"), F.col("b").alias("node"))
    if loose.isEmpty():
        return found.select("a", "b"), known
    loose = _write(spark, placed.join(loose, ["block", "node"], "left_semi"), f"{at}/loose")
    pools = loose.groupBy("block").agg(F.ceil(F.sum("size") / part).cast("int").alias("pools"))
    members_again = placed.join(pools, "block").select("block", "node", "part", F.explode(F.sequence(F.lit(0), F.col("pools") - 1)).alias("pool"))
    loose_again = loose.join(pools, "block").select(
        "block", "node", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.pmod(F.xxhash64("node", F.lit(1)), F.col("pools")).cast("int").alias("pool")
    )
    again = search(members_again.union(loose_again).distinct().withColumn("cut", F.lit(False)), "again")
    return found.where("linked").union(again).select("a", "b"), known


def similar_nodes(docs: DataFrame, width: int, percent: int, part: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Each row's ``doc_id``, ``node``, ``n_shingles``; the nodes with links or copies; and ``node``, ``text`` of those with links.

    Nodes have ``root``, ``least`` (id), ``size``, ``copies`` (rows) and ``linked``.
    """
    spark, at = docs.sparkSession, run_folder(docs.sparkSession, "similar_documents")
    nodes = _write(spark, docs.select("doc_id", shingle_node("text", width).alias("of")).select("doc_id", "of.*"), f"{at}/nodes")
    links, texts = similar_links(docs, nodes, width, percent, part)
    least = nodes.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("least"), F.first("n_shingles").alias("size"), F.count("*").alias("copies"))
    grouped = least.join(components(links), "node", "left").where("copies > 1 OR root IS NOT NULL")
    grouped = grouped.select("node", F.coalesce("root", "node").alias("root"), "least", "size", "copies", F.col("root").isNotNull().alias("linked"))
    return nodes, _write(spark, grouped, f"{at}/groups"), texts


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80, part: int = PART) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``n_links`` for every row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked if the Jaccard similarity of their distinct
    ``width``-word shingles is ``percent`` or more; ``component_id`` is the
    smallest id that links lead to, the document's own included, and ``n_links``
the number of other rows that the document is linked to, copies included. A text with
    fewer words is one shingle. Null texts and texts without words have no
    shingles and no links. Ids may repeat or be null; a null id is never a
    component's unless it has no other.
    """
    nodes, groups, texts = similar_nodes(docs, width, percent, part)
    smallest = groups.groupBy("root").agg(F.min("least").alias("component_id"))
    links = count_links(groups.where("linked").select("node", "root", "size", "copies"), texts, width, percent, part)
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    named = groups.join(smallest, "root").join(links, "node", "left").select("node", "component_id", n_links.alias("n_links"))
    named = _write(docs.sparkSession, named, run_folder(docs.sparkSession, "component_ids"))
    return nodes.join(named, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80, part: int = PART) -> DataFrame:
    """``docs`` with one row of each group of :func:`similar_documents`: the one with the smallest id.

    Documents without words are in no group and stay. Rows that repeat an id
    with the same words (or none) are copies, of which one stays.
    """
    nodes, groups, _ = similar_nodes(docs, width, percent, part)
    name = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "node")
    grouped = nodes.join(groups.select("node", "root"), "node").select("root", "doc_id", "node").distinct()
    first = grouped.groupBy("root").agg(F.min(rank).alias("first"))
    extra = grouped.join(first, "root").where(rank != F.col("first")).select(name.alias("_id"), F.col("node").alias("_node"))
    extra = _write(docs.sparkSession, extra, run_folder(docs.sparkSession, "near_copies"))
    repeated = nodes.groupBy(name.alias("_id")).count().where("count > 1").select("_id")
    perhaps = is_marked(F.xxhash64("_id"), extra.select("_id").union(repeated).select(F.xxhash64("_id").alias("key")))
    whole = docs.select(F.struct("*").alias("_row"), name.alias("_id")).withColumn("_perhaps", perhaps)  # only these rows are moved
    keyed = whole.where("_perhaps").withColumn("_node", F.coalesce(shingle_node("_row.text", width)["node"], F.lit(0)))
    copy = F.row_number().over(Window.partitionBy("_id", "_node").orderBy("_id"))
    kept = keyed.withColumn("_copy", copy).where("_copy = 1").join(extra, ["_id", "_node"], "left_anti")
    kept = whole.where("NOT _perhaps").select("_row").union(kept.select("_row"))
    return kept.select(*[F.col("_row").getField(c).alias(c) for c in docs.columns])
