"""Approximate nearest neighbours by cosine with a hierarchical k-means tree.

The tree is fitted on at most ``sample_rows`` vectors; every vector is then filed
under a leaf. A query walks the tree best bin first: a priority queue holds the
branches seen so far and always opens the one whose centre is nearest, so leaves come
out in order of promise. How many leaves a query visits is calibrated: for a set of
queries the exact neighbours are found by comparing with all vectors, and visits are
widened until the wanted share of those neighbours lies in visited leaves.

Equal vectors are neighbours of the same queries in the same order, so of each
distinct vector only the ``k + 1`` smallest ids are filed, and equal queries are
searched once. A vector that holds a third of all rows then costs as much as any
other. Large leaves are split into blocks, each compared with the leaf's queries in
one matrix product.

Defined results for odd input: vectors that are null, zero, or hold null or
non-finite numbers take no part, nor do those whose length is not the most common
one. Equal scores go to the smaller id. With fewer than ``k`` others all are returned.
Ids are expected to be unique; a repeated id counts once per different vector.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tillroll.llm.scratch import written
from tillroll.sources.tables import read_table

K = 5
SAMPLE_ROWS = 20_000
BRANCHES = 8
LEAF_SAMPLE = 64
CALIBRATION_QUERIES = 200
WANTED_RECALL = 0.98
BLOCK_ROWS = 4096
FOUND = "query_id long, vec_id long, score double"


class Tree(NamedTuple):
    """Nodes in one array; node i's children are ``first[i]`` to ``first[i] + count[i]``, leaves have none."""

    centres: np.ndarray
    first: np.ndarray
    count: np.ndarray

    def leaves(self) -> np.ndarray:
        return np.flatnonzero(self.count == 0)


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_tree(vectors: np.ndarray, branches: int = BRANCHES, leaf_size: int = LEAF_SAMPLE, seed: int = 3) -> Tree:
    """Split unit vectors by k-means again and again until parts are small or cannot be split."""
    rng = np.random.default_rng(seed)
    centres, first, count, parts = [vectors.mean(axis=0) if len(vectors) else np.zeros(vectors.shape[1])], [0], [0], [vectors]
    node = 0
    while node < len(parts):
        part = parts[node]
        if len(part) > leaf_size:
            means = part[rng.choice(len(part), min(branches, len(part)), replace=False)]
            for _ in range(10):
                nearest = np.argmax(part @ means.T, axis=1)
                means = np.stack([part[nearest == i].mean(axis=0) for i in np.unique(nearest)])
                means /= np.maximum(np.linalg.norm(means, axis=1, keepdims=True), 1e-12)
            nearest = np.argmax(part @ means.T, axis=1)
            used = np.unique(nearest)
            if len(used) > 1:
                first[node], count[node] = len(parts), len(used)
                for i in used:
                    centres.append(means[i])
                    parts.append(part[nearest == i])
                    first.append(0)
                    count.append(0)
        parts[node] = part[:0]
        node += 1
    return Tree(np.array(centres), np.array(first), np.array(count))


def leaf_of(tree: Tree, vectors: np.ndarray) -> np.ndarray:
    """The leaf each vector is filed under: the nearest child at every step down."""
    node = np.zeros(len(vectors), np.int64)
    while True:
        inner = np.flatnonzero(tree.count[node] > 0)
        if not len(inner):
            return node
        for parent in np.unique(node[inner]):
            rows = inner[node[inner] == parent]
            children = tree.first[parent] + np.arange(tree.count[parent])
            node[rows] = children[np.argmax(vectors[rows] @ tree.centres[children].T, axis=1)]


def leaves_by_promise(tree: Tree, query: np.ndarray) -> Iterator[int]:
    """Leaves in best-bin-first order."""
    queue = [(0.0, 0)]
    while queue:
        _, node = heapq.heappop(queue)
        if tree.count[node] == 0:
            yield node
            continue
        children = tree.first[node] + np.arange(tree.count[node])
        for distance, child in zip((-(tree.centres[children] @ query)).tolist(), children.tolist()):
            heapq.heappush(queue, (distance, child))


def best_matches(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pa.Table:
    """The ``k`` nearest rows of ``vectors`` for each query, in double precision.

    The matrix product only preselects: its last digits depend on a row's place. The
    scores returned are summed in a fixed order, so equal vectors tie exactly.
    """
    found = []
    size = np.linalg.norm(vectors, axis=1)
    rough = (queries / np.linalg.norm(queries, axis=1, keepdims=True)) @ (vectors / size[:, None]).T
    for query_id, query, row in zip(query_ids, queries, rough):
        least = np.partition(row, len(row) - k)[len(row) - k] if len(row) > k else -np.inf
        near = np.flatnonzero(row >= least - 1e-12)
        score = (vectors[near] * query).sum(axis=1) / (size[near] * np.linalg.norm(query))
        order = np.lexsort((ids[near], -score))[:k]
        found.append((np.full(len(order), query_id), ids[near][order], score[order]))
    columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.table({"query_id": columns[0], "vec_id": columns[1], "score": columns[2]})


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not len(column):
        return np.zeros((0, 1))
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable_vectors(table: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """Ids and vectors that have a direction, all of the most common length."""
    value = F.col("vector")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector")).filter(
        F.col("vec_id").isNotNull() & value.isNotNull() & finite & F.exists(value, lambda x: x != 0)
    )
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("vector") == (length["n"] if length else 0))


def _top(found: DataFrame, k: int) -> DataFrame:
    place = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k)


def calibrate_visits(tree: Tree, filed: DataFrame, queries: np.ndarray, k: int, wanted: float) -> int:
    """Fewest leaves to visit so that ``wanted`` of the exact ``k`` nearest vectors are met.

    ``queries`` are few and compared with every filed vector, block by block.
    """
    if not len(queries):
        return 1
    numbers = np.arange(len(queries))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf, vectors = batch.column(0).to_numpy(), _matrix(batch.column(1))
                table = best_matches(numbers, queries, np.arange(len(leaf)), vectors, k)
                yield from table.set_column(1, "vec_id", pa.array(leaf[table["vec_id"].to_numpy()], pa.int64())).to_batches()

    exact = _top(filed.select("leaf", "vector").mapInArrow(compare, FOUND), k).collect()
    order = [{leaf: i for i, leaf in enumerate(leaves_by_promise(tree, query))} for query in unit(queries)]
    needed = np.sort([order[row["query_id"]][row["vec_id"]] + 1 for row in exact])
    return int(needed[min(len(needed) - 1, int(np.ceil(wanted * len(needed))) - 1)])


def nearest_neighbours(
    table: DataFrame, is_query: Column, k: int = K, vec_id: str = "vec_id", vector: str = "embedding",
    sample_rows: int = SAMPLE_ROWS, wanted_recall: float = WANTED_RECALL,
) -> DataFrame:
    """For every row with ``is_query`` (over ``vec_id``) its ``k`` nearest other rows: query_id, rank, vec_id, score."""
    rows = usable_vectors(table, vec_id, vector)
    copy = F.row_number().over(W.partitionBy("vector").orderBy("vec_id"))
    distinct = written(rows.withColumn("copy", copy).filter(F.col("copy") <= k + 1))
    total = max(distinct.count(), 1)
    draw = F.xxhash64("vec_id", F.lit(1)).bitwiseAND(2**31 - 1) / 2**31
    sample = distinct.filter(draw < sample_rows / total).limit(2 * sample_rows).select("vector").toArrow()
    width = len(sample["vector"][0]) if sample.num_rows else 1
    tree = build_tree(unit(_matrix(sample["vector"])) if sample.num_rows else np.zeros((0, width)))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = leaf_of(tree, unit(_matrix(batch.column("vector"))))
                yield batch.select(["vec_id", "vector"]).append_column("leaf", pa.array(leaf, pa.int64()))

    kind = distinct.schema["vector"].dataType.simpleString()
    filed = written(distinct.mapInArrow(file, f"vec_id long, vector {kind}, leaf long"))
    asked = rows.filter(is_query).groupBy("vector").agg(F.min("vec_id").alias("query_id"))
    trial = _matrix(asked.orderBy(F.xxhash64("query_id")).limit(CALIBRATION_QUERIES).select("vector").toArrow()["vector"])
    visits = calibrate_visits(tree, filed, trial, k + 1, wanted_recall)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = [[leaf for leaf, _ in zip(leaves_by_promise(tree, q), range(visits))] for q in unit(_matrix(batch.column("vector")))]
                row = np.repeat(np.arange(len(leaves)), [len(x) for x in leaves])
                visited = batch.select(["query_id", "vector"]).take(pa.array(row))
                yield visited.append_column("leaf", pa.array(np.concatenate(leaves), pa.int64()))

    blocks = filed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    visiting = (
        asked.mapInArrow(visit, f"query_id long, vector {kind}, leaf long")
        .join(blocks, "leaf")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    blocked = filed.join(blocks.select("leaf", F.col("blocks").alias("of")), "leaf").select(
        F.col("leaf").alias("leaf"), F.pmod(F.xxhash64("vec_id"), F.col("of")).cast("int").alias("block"), "vec_id", "vector"
    )

    def compare_block(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not (queries.num_rows and vectors.num_rows):
            return best_matches(np.zeros(0), np.zeros((0, 1)), np.zeros(0), np.ones((1, 1)), k)
        ids, values = vectors["vec_id"].to_numpy(), _matrix(vectors["vector"])
        parts = [
            best_matches(part["query_id"].to_numpy(), _matrix(part["vector"]), ids, values, k + 1)
            for part in (queries.slice(at, 256) for at in range(0, queries.num_rows, 256))
        ]
        return pa.concat_tables(parts)

    found = visiting.groupBy("leaf", "block").cogroup(blocked.groupBy("leaf", "block")).applyInArrow(compare_block, FOUND)
    lists = _top(found, k + 1).withColumnRenamed("query_id", "first_id")
    members = (
        rows.filter(is_query)
        .select(F.col("vec_id").alias("query_id"), "vector")
        .join(asked.select("vector", F.col("query_id").alias("first_id")), "vector")
        .select("query_id", "first_id")
    )
    others = members.join(lists, "first_id").filter(F.col("query_id") != F.col("vec_id")).select("query_id", "vec_id", "score")
    return _top(others, k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other embeddings of every embedding whose id is divisible by 50."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
