"""Exact top-k search by inner product, with cover trees over queries and vectors.

Vectors and queries are cut into blocks, each indexed by a tree whose nodes
cover their members within a radius. A pair of nodes is skipped when even the
best product that its radii allow is below the k-th score of every query in the
group; what remains is computed exactly. Blocks meet by a key that spreads the
vectors over tasks, so neither side is ever held whole anywhere.
"""

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlens.workspace import materialise

#: Vectors in one tree.
BLOCK_ROWS = 4096
#: Vectors in a tree's smallest nodes.
LEAF_ROWS = 64
#: Trees of vectors that one task compares with a tree of queries, about.
TREES_TOGETHER = 4

FOUND_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def scaled(vector: Column, factor: float) -> Column:
    """Components times ``factor``, rounded down; null if a component is null or not finite, or the vector is null."""
    numbers = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(numbers, lambda x: F.floor(x * factor).cast("double")))


class CoverTree:
    """Vectors in an order in which every node's members are neighbours.

    Node i covers rows ``begin[i]`` to ``end[i]`` within ``radius[i]`` of
    ``center[i]``; its children are ``children[i]``, none for a leaf.
    """

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.begin, self.end, self.radius, self.children, centers = [], [], [], [], []
        order: list[np.ndarray] = []

        def grow(members: np.ndarray, center: int, start: int) -> int:
            apart = np.sqrt(np.maximum(((rows[members] - rows[center]) ** 2).sum(axis=1), 0))
            node, radius = len(self.begin), float(apart.max())
            self.begin.append(start)
            self.end.append(start + len(members))
            self.radius.append(radius)
            self.children.append([])
            centers.append(center)
            if len(members) <= LEAF_ROWS or radius == 0:
                order.append(members)
                return node
            # A net of half the radius: each center is further than that from those before it.
            owner, nearest, chosen = np.zeros(len(members), np.int64), apart, [center]
            while nearest.max() > radius / 2:
                far = int(nearest.argmax())
                new = np.sqrt(((rows[members] - rows[members[far]]) ** 2).sum(axis=1))
                closer = new < nearest
                owner[closer] = len(chosen)
                nearest = np.where(closer, new, nearest)
                chosen.append(members[far])
                if len(chosen) * LEAF_ROWS > 4 * len(members):
                    break  # no structure at this scale: cover what is left more widely
            for number, point in enumerate(chosen):
                own = members[owner == number]
                if len(own):
                    self.children[node].append(grow(own, int(point), start))
                    start += len(own)
            return node

        grow(np.arange(len(rows)), 0, 0)
        permuted = np.concatenate(order)
        self.ids, self.rows, self.center = ids[permuted], rows[permuted], rows[centers]
        self.norm = np.sqrt((self.center**2).sum(axis=1))


def search(queries: CoverTree, data: CoverTree, scores: np.ndarray, found: np.ndarray) -> None:
    """Update each query's best ``scores`` and the ids ``found`` with a tree of vectors.

    Both have a row per query, best first, ties by smaller id; places not yet
    taken score minus infinity. Rows with the query's own id take no part.
    """
    best = queries.center @ data.center.T
    reach_q, reach_d = np.array(queries.radius), np.array(data.radius)
    best += np.outer(reach_q, data.norm) + np.outer(queries.norm, reach_d) + np.outer(reach_q, reach_d)
    best += 1e-9 * np.abs(best) + 1e-6  # never below the true bound by rounding
    todo = [(0, 0)]
    while todo:
        q, d = todo.pop()
        a, b = queries.begin[q], queries.end[q]
        if best[q, d] < scores[a:b, -1].min():
            continue
        parts_q, parts_d = queries.children[q], data.children[d]
        if parts_q and (not parts_d or reach_q[q] > reach_d[d]):
            todo.extend((p, d) for p in parts_q)
        elif parts_d:
            todo.extend((q, p) for p in sorted(parts_d, key=lambda p: best[q, p]))
        else:
            c, e = data.begin[d], data.end[d]
            product = queries.rows[a:b] @ data.rows[c:e].T
            ids = np.broadcast_to(data.ids[c:e], product.shape)
            product[ids == queries.ids[a:b, None]] = -np.inf
            rows = np.flatnonzero((product >= scores[a:b, -1:]).any(axis=1))
            if len(rows):
                both = np.hstack([scores[a + rows], product[rows]])
                names = np.hstack([found[a + rows], ids[rows]])
                order = np.lexsort((names, -both), axis=1)[:, : scores.shape[1]]
                scores[a + rows] = np.take_along_axis(both, order, axis=1)
                found[a + rows] = np.take_along_axis(names, order, axis=1)


def _trees(vectors: DataFrame) -> DataFrame:
    """Rows of ``id`` and ``vector`` as pickled trees, one for each size of vector and block."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def tree(size: int) -> pa.RecordBatch:
            ids, rows = (np.concatenate(x) for x in zip(*held.pop(size)))
            return pa.RecordBatch.from_pydict({"size": [size], "tree": [pickle.dumps(CoverTree(ids, rows))]}, pa.schema([("size", pa.int32()), ("tree", pa.binary())]))

        for batch in batches:
            ids, lists = batch.column(0).to_numpy(), batch.column(1)
            sizes = np.diff(lists.offsets.to_numpy())
            for size in np.unique(sizes).tolist():
                own = np.flatnonzero(sizes == size)
                rows = lists.take(pa.array(own)).flatten().to_numpy(zero_copy_only=False).reshape(len(own), size)
                for at in range(0, len(own), BLOCK_ROWS):
                    held.setdefault(size, []).append((ids[own[at : at + BLOCK_ROWS]], rows[at : at + BLOCK_ROWS]))
                    if sum(len(x) for x, _ in held[size]) >= BLOCK_ROWS:
                        yield tree(size)
        for size in list(held):
            yield tree(size)

    return vectors.mapInArrow(index, "size int, tree binary")


def top_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` largest inner products.

    ``vectors`` has ``id`` and ``vector``, whole numbers as doubles whose products
    stay below 2**53. Rows with a null id or vector take no part, nor do rows
    with the query's own id; only vectors of equal size are compared. Equal
    scores rank by smaller id. Fewer than ``k`` candidates are all returned. Of
    rows that share an id one counts, that with the smallest vector.
    """
    vectors = vectors.where(F.col("id").isNotNull() & F.col("vector").isNotNull())
    vectors = vectors.groupBy("id", is_query.alias("_asked")).agg(F.min("vector").alias("vector"))
    asked = materialise(vectors.where("_asked").select("id", "vector"))
    vectors = vectors.select("id", "vector")
    groups = max(1, -(-asked.count() // BLOCK_ROWS))
    queries = materialise(_trees(asked.repartition(groups)).withColumn("group", F.monotonically_increasing_id()))
    names = [(r["group"], r["size"]) for r in queries.select("group", "size").collect()]  # one per block of queries
    data = materialise(_trees(vectors))
    shards = max(1, data.count() // TREES_TOGETHER)

    spark = vectors.sparkSession
    named = F.broadcast(spark.createDataFrame(names, "group bigint, size int"))
    data = data.withColumn("shard", F.pmod(F.monotonically_increasing_id() + F.spark_partition_id(), F.lit(shards)))
    data = data.join(named, "size").select("group", "shard", F.col("tree").alias("vectors"))
    queries = queries.select("group", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shards - 1).cast("bigint"))).alias("shard"), F.col("tree").alias("queries"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, asked, scores, found = None, None, None, None

        def best() -> pa.RecordBatch:
            taken = np.isfinite(scores)
            ids = np.broadcast_to(asked.ids[:, None], scores.shape)
            columns = [pa.array(x[taken].astype(np.int64)) for x in (ids, found, scores)]
            return pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

        for batch in batches:
            for number, trees, those in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                if number != group:
                    if group is not None:
                        yield best()
                    group, asked = number, pickle.loads(those.as_py())
                    scores = np.full((len(asked.ids), k), -np.inf)
                    found = np.full((len(asked.ids), k), np.iinfo(np.int64).max)
                search(asked, pickle.loads(trees.as_py()), scores, found)
        if group is not None:
            yield best()

    met = data.join(queries, ["group", "shard"]).select("group", "vectors", "queries")
    found = met.mapInArrow(compare, FOUND_SCHEMA)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
