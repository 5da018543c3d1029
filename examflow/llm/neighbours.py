"""Nearest neighbours of many query vectors through low-dimensional stable projections.

Vectors are projected to a few dimensions with normally distributed weights, and a kd-tree splits the table into cells
in the projected space. The squared ratio of projected to true distance follows a chi-square law, so a cell or leaf need
not be searched once it lies so far from the query that a vector nearer than the k-th found is there with a chance below
`1 - confidence`.

1. The tree is fitted to a bounded sample; every row then gets its cell, and every cell its exact bounds.
2. Each query is searched for in its own cell, which gives the distance that others have to beat.
3. It goes on to those cells only that this distance doesn't exclude.

Within a cell, a smaller tree orders the leaves by projected distance, and their vectors are measured exactly. Cells with
many rows are searched in blocks, and so are cells that many queries reach, so a task holds a bounded number of both.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examflow.llm.tables import read_corpus, settled

PROJECTED = 8
LEAF = 64
BLOCK_ROWS = 16_384
BLOCK_QUERIES = 4_096
# Rows that the tree is fitted to, and cells that it has at most.
SAMPLE_ROWS = 65_536
MOST_CELLS = 4_096

Splits = list[tuple[int, float] | None]


def chi_square_quantile(p: float, dimensions: int) -> float:
    """The value below which a chi-square variable of an even number of dimensions lies with chance p."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        x = (low + high) / 2
        term, total = 1.0, 1.0
        for i in range(1, dimensions // 2):
            term *= x / 2 / i
            total += term
        low, high = (x, high) if 1 - np.exp(-x / 2) * total < p else (low, x)
    return high


def kd_leaves(points: np.ndarray, leaf: int = LEAF) -> list[np.ndarray]:
    """Row numbers of each leaf: split at the median of the widest dimension until `leaf` rows are left."""
    leaves, open_nodes = [], [np.arange(len(points))]
    while open_nodes:
        rows = open_nodes.pop()
        if len(rows) <= leaf:
            leaves.append(rows)
            continue
        part = points[rows]
        widest = int(np.argmax(part.max(axis=0) - part.min(axis=0)))
        order = np.argpartition(part[:, widest], len(rows) // 2)
        open_nodes += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return leaves


def projection(length: int) -> np.ndarray:
    """The weights that project vectors of `length` numbers."""
    return np.random.default_rng(1).normal(size=(length, PROJECTED))


def fit_splits(points: np.ndarray, depth: int) -> Splits:
    """A kd-tree of `depth` levels as (dimension, value) by node; the children of node n are 2n + 1 and 2n + 2."""
    splits: Splits = [None] * (2 ** depth - 1)
    parts = {0: points}
    for node in range(len(splits)):
        part = parts.pop(node, points[:0])
        if len(part):
            widest = int(np.argmax(part.max(axis=0) - part.min(axis=0)))
            splits[node] = (widest, float(np.median(part[:, widest])))
            below = part[:, widest] < splits[node][1]
            parts[2 * node + 1], parts[2 * node + 2] = part[below], part[~below]
    return splits


def search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, within: np.ndarray, k: int,
           limit: float) -> list[tuple[int, int | None, float | None, int]]:
    """`(query, row, distance, 0)` of each query's k nearest rows found at a distance up to `within`, its own id left out.

    One more row per query, `(query, None, None, n)`, tells how many vectors were measured for it.
    """
    if not len(vectors):
        return []
    weights = projection(vectors.shape[1])
    points = vectors @ weights
    leaves = kd_leaves(points)
    order, ends = np.concatenate(leaves), np.cumsum([0, *map(len, leaves)])
    vectors, ids = vectors[order], ids[order]
    low = np.array([points[rows].min(axis=0) for rows in leaves])
    high = np.array([points[rows].max(axis=0) for rows in leaves])
    found = []
    for query, own, place, reach in zip(queries, query_ids, queries @ weights, within):
        gap = (np.maximum(np.maximum(low - place, place - high), 0) ** 2).sum(axis=1)
        best_distance, best_id, measured = np.empty(0), np.empty(0, dtype=ids.dtype), 0
        for n in np.argsort(gap, kind="stable"):
            if gap[n] > limit * reach ** 2:
                break
            rows = slice(ends[n], ends[n + 1])
            distance = np.sqrt(((vectors[rows] - query) ** 2).sum(axis=1))
            measured += len(distance)
            near = (ids[rows] != own) & (distance <= reach)
            if near.any():
                best_distance, best_id = np.append(best_distance, distance[near]), np.append(best_id, ids[rows][near])
                keep = np.lexsort((best_id, best_distance))[:k]
                best_distance, best_id = best_distance[keep], best_id[keep]
                if len(best_id) == k:
                    reach = best_distance[-1]
        found += [(int(own), int(i), float(d), 0) for i, d in zip(best_id, best_distance)]
        found.append((int(own), None, None, measured))
    return found


def _projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each vector's place in the projected space."""
    for batch in batches:
        lengths = batch.column("length").to_numpy()
        places = np.empty((len(lengths), PROJECTED))
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            places[at] = batch.column("vector").take(pa.array(at)).flatten().to_numpy().reshape(len(at), length) @ projection(length)
        yield batch.append_column("place", pa.array(list(places), pa.list_(pa.float64())))


def _in_cells(splits: Splits) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add the cell that each place lies in."""
    dimension = np.array([s[0] if s else 0 for s in splits], dtype=np.int64)
    value = np.array([s[1] if s else 0.0 for s in splits])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column("place").flatten().to_numpy().reshape(-1, PROJECTED)
            node = np.zeros(len(places), np.int64)
            for _ in range((len(splits) + 1).bit_length() - 1):
                node = 2 * node + 1 + (places[np.arange(len(places)), dimension[node]] >= value[node])
            yield batch.append_column("cell", pa.array(node.astype(np.int32)))
    return run


def _cells_in_reach(bounds: list, limit: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row per query and cell, other than its own, that may hold a vector nearer than `reach`."""
    cells = np.array([b.cell for b in bounds], np.int32)
    low, high = np.array([b.low for b in bounds]), np.array([b.high for b in bounds])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column("place").flatten().to_numpy().reshape(-1, PROJECTED)
            for i, (place, own, reach) in enumerate(zip(places, batch.column("cell").to_pylist(), batch.column("reach").to_pylist())):
                gap = (np.maximum(np.maximum(low - place, place - high), 0) ** 2).sum(axis=1)
                others = cells[~(gap > limit * reach ** 2) & (cells != own)]
                if len(others):
                    one = batch.slice(i, 1).take(pa.array(np.zeros(len(others), np.int64)))
                    yield one.set_column(one.schema.get_field_index("cell"), "cell", pa.array(others))
    return run


def _search_block(k: int, limit: float) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        vectors = np.array(table.column("vector").to_pylist(), dtype=np.float64).reshape(table.num_rows, -1)
        ids, reach = table.column("vec_id").to_numpy(), table.column("reach").to_numpy()
        asked = ~np.isnan(reach)
        found = search(vectors[~asked], ids[~asked], vectors[asked], ids[asked], reach[asked], k, limit)
        columns = list(zip(*found)) or [(), (), (), ()]
        types = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64(), "measured": pa.int64()}
        return pa.table({name: pa.array(values, kind) for (name, kind), values in zip(types.items(), columns)})
    return run


def _search_cells(rows: DataFrame, queries: DataFrame, k: int, limit: float) -> DataFrame:
    """Search each query in the cell that it names. Only cells that very many queries name are read more than once."""
    def blocks(df: DataFrame, size: int, name: str) -> DataFrame:
        return df.groupBy("length", "cell").agg(F.ceil(F.count("*") / size).cast("int").alias(name))

    sizes = blocks(rows, BLOCK_ROWS, "row_blocks").join(blocks(queries, BLOCK_QUERIES, "query_blocks"), ["length", "cell"])

    def placed(df: DataFrame, own: str, other: str, reach: F.Column) -> DataFrame:
        drawn = F.pmod(F.xxhash64("vec_id"), F.col(f"{own}_blocks")).cast("int").alias(f"{own}_block")
        every = F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(f"{other}_block")
        return df.join(sizes, ["length", "cell"]).select("length", "cell", "vec_id", "vector", reach.alias("reach"), drawn, every)

    stored = placed(rows, "row", "query", F.lit(float("nan")))
    return stored.unionByName(placed(queries, "query", "row", F.col("reach"))).groupBy("length", "cell", "row_block", "query_block") \
        .applyInArrow(_search_block(k, limit), "query_id bigint, vec_id bigint, score double, measured bigint")


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 10, confidence: float = 0.99, cell_rows: int = BLOCK_ROWS) -> DataFrame:
    """`(query_id, rank, vec_id, score, n_measured)`: the k nearest rows of each row for which the SQL condition `is_query` holds.

    `vectors` has `vec_id` bigint and `embedding`, an array of numbers; `score` is the Euclidean distance in double
    precision, ties go to the smaller vec_id. `n_measured` counts the vectors whose distance to the query was measured.
    Vectors that are null, empty, all zero, or hold a null or non-finite number take no part, and neither do rows without
    an id. Vectors are compared with those of their own length. Rows that share a vec_id count as one vector, the
    smallest of them. `cell_rows` is the number of rows that a cell of the tree is meant to hold.
    """
    value = F.col("embedding").cast("array<double>")
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    one_each = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding")).filter(F.col("vec_id").isNotNull() & sound) \
        .groupBy("vec_id").agg(F.min("embedding").alias("embedding")) \
        .select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), F.size("embedding").alias("length"),
                F.coalesce(F.expr(is_query), F.lit(False)).alias("asked"))
    columns = "vec_id bigint, vector array<double>, length int, asked boolean, place array<double>"
    points = settled(one_each.mapInArrow(_projected, columns))

    cells = min(MOST_CELLS, -(-points.count() // cell_rows))
    sample = points.select("place").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).collect() if cells > 1 else []
    splits = fit_splits(np.array([r.place for r in sample]), (cells - 1).bit_length()) if cells > 1 else []
    rows = settled(points.mapInArrow(_in_cells(splits), columns + ", cell int"))

    def edge(of: Callable) -> F.Column:
        return F.array(*[of(F.col("place")[i]) for i in range(PROJECTED)])
    bounds = rows.groupBy("cell").agg(edge(F.min).alias("low"), edge(F.max).alias("high")).collect()

    limit = chi_square_quantile(confidence, PROJECTED)
    queries = rows.filter("asked").withColumn("reach", F.lit(float("inf")))
    first = settled(_search_cells(rows, queries, k, limit))
    by_distance = Window.partitionBy("query_id").orderBy(F.col("vec_id").isNull(), "score", "vec_id")
    kth = first.withColumn("rank", F.row_number().over(by_distance)).filter((F.col("rank") == k) & F.col("vec_id").isNotNull()) \
        .select(F.col("query_id").alias("vec_id"), F.col("score").alias("kth"))
    onward = queries.join(kth, "vec_id", "left").withColumn("reach", F.coalesce("kth", "reach")).drop("kth")
    onward = settled(onward.mapInArrow(_cells_in_reach(bounds, limit), columns + ", cell int, reach double"))
    found = first.unionByName(_search_cells(rows, onward, k, limit))
    return found.withColumn("rank", F.row_number().over(by_distance)) \
        .withColumn("n_measured", F.sum("measured").over(Window.partitionBy("query_id"))) \
        .filter((F.col("rank") <= k) & F.col("vec_id").isNotNull()).select("query_id", "rank", "vec_id", "score", "n_measured")


def run_nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth vector."""
    return nearest_neighbours(read_corpus(spark, folder, "embeddings"), "vec_id % 100 = 0")
