"""Exact top-k search by inner product with M-trees.

Adding one component that lifts all vectors to the same length turns the largest inner product into
the smallest distance, and distances obey the triangle inequality. Vectors are dealt into pages by
the nearest of a few routing objects. A page is cut into nodes; each has a centre, a covering radius
and, for every entry, the entry's distance to the centre. A query visits nodes in order of the least
distance that any entry can have, and stops when that exceeds its k-th best. In a node, an entry whose
stored distance differs too much from the query's own distance to the centre is skipped uncomputed.

First every query searches one page near it. What it finds there bounds the search of all others, and
pages out of reach aren't sent to it at all. Queries are dealt into blocks, so no task holds more than
one page and one block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivergrid.llm.staging import staged
from rivergrid.llm.workers import send_package

#: Routing objects: a fixed number, drawn by hash from all vectors.
ROUTES = 64
PAGE = 8192
NODE = 256
BLOCK = 4096
#: Relative room for rounding in distances; bounds are widened by it, so no result is lost.
ROOM = 1e-9


def scaled(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) of every component; null if the vector or a component is null or not finite."""
    x = F.transform(vector, lambda v: v.cast("double"))
    whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return F.when(F.coalesce(whole, F.lit(False)), F.transform(x, lambda v: F.floor(v * scale)))


def _matrix(vectors: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """The vectors as rows; short ones end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    size = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < size[:, None]] = vectors.flatten().to_numpy()
    return out


def _distance(q: np.ndarray, v: np.ndarray, length2: float) -> np.ndarray:
    """Distances of queries to vectors lifted to the squared length ``length2``."""
    return np.sqrt(np.maximum((q * q).sum(axis=1)[:, None] + length2 - 2 * (q @ v.T), 0))


def _between(v: np.ndarray, w: np.ndarray, length2: float) -> np.ndarray:
    """Distances between lifted vectors."""
    lift = lambda x: np.sqrt(np.maximum(length2 - (x * x).sum(axis=1), 0))
    return np.sqrt(np.maximum(2 * length2 - 2 * (v @ w.T + lift(v)[:, None] * lift(w)[None, :]), 0))


class Page:
    """An M-tree of two levels over one page of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, length2: float):
        self.length2 = length2
        centres = vectors[:: NODE]
        far = _between(vectors, centres, length2)
        node = far.argmin(axis=1)
        parent = far[np.arange(len(ids)), node]
        order = np.lexsort((parent, node))
        self.ids, self.vectors, self.parent = ids[order], vectors[order], parent[order]
        self.centres = centres
        self.starts = np.searchsorted(node[order], np.arange(len(centres) + 1))
        self.radius = np.array([self.parent[b - 1] if b > a else -np.inf for a, b in zip(self.starts, self.starts[1:])])

    def search(self, ids: np.ndarray, queries: np.ndarray, bound: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of queries, ids and scores of the best k entries of each; ``bound`` has the least score wanted."""
        room = ROOM * (self.length2 + (queries * queries).sum(axis=1) + 1)
        reach = lambda q: np.sqrt(np.maximum((queries[q] ** 2).sum(axis=1) + self.length2 - 2 * bound[q] + room[q], 0)) + np.sqrt(room[q])
        centre = _distance(queries, self.centres, self.length2)
        least = np.maximum(centre - self.radius, 0)
        order = least.argsort(axis=1)
        found = tuple(np.zeros(0, np.int64) for _ in range(3))
        for step in range(len(self.centres)):
            node = order[:, step]
            active = np.flatnonzero(least[np.arange(len(ids)), node] <= reach(np.arange(len(ids))))
            if not len(active):
                break
            new = [found]
            for n in np.unique(node[active]):
                q = active[node[active] == n]
                a, b = self.starts[n], self.starts[n + 1]
                limit = reach(q)
                lo = a + np.searchsorted(self.parent[a:b], (centre[q, n] - limit).min(), "left")
                hi = a + np.searchsorted(self.parent[a:b], (centre[q, n] + limit).max(), "right")
                score = queries[q] @ self.vectors[lo:hi].T
                x, y = np.nonzero((score >= bound[q, None]) & (self.ids[lo:hi][None, :] != ids[q, None]))
                new.append((q[x], self.ids[lo + y], score[x, y].astype(np.int64)))
            query, other, score = (np.concatenate(x) for x in zip(*new))
            best = np.lexsort((other, -score, query))
            query, other, score = query[best], other[best], score[best]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            last = rank == k - 1
            bound[query[last]] = score[last]
            found = query[rank < k], other[rank < k], score[rank < k]
        return found


def nearest_by_inner_product(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k largest inner products, ties to the smaller id.

    Both tables have columns vec_id and vector, an array of whole numbers as ``scaled`` makes it. Rows
    with a null id or vector take no part, and a query is not its own result. Short vectors count as
    ending in zeros. Scores are exact up to 2^53. Rows that repeat an id are results of their own,
    but a repeated query is searched once.
    """
    spark = vectors.sparkSession
    send_package(spark)
    there = F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
    items = staged(vectors.where(there).select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")), "vectors")
    asked = queries.where(there).select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>"))
    asked = staged(asked.dropDuplicates(["vec_id"]), "queries")
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    length2, width = items.agg(F.max(square), F.max(F.size("vector"))).first()
    width = max(width or 0, asked.agg(F.max(F.size("vector"))).first()[0] or 0)
    n_queries = asked.count()
    out = "query_id long, vec_id long, score long"
    if length2 is None or not n_queries:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    routes = np.zeros((ROUTES, width))
    drawn = items.orderBy(F.xxhash64("vec_id"), "vec_id").limit(ROUTES).collect()
    for row, r in zip(routes, drawn):
        row[: len(r.vector)] = r.vector
    routes = routes[: len(drawn)]

    @F.arrow_udf(T.StructType([T.StructField("route", T.IntegerType()), T.StructField("far", T.DoubleType())]))
    def nearest_route(x: pa.Array) -> pa.Array:
        d = _between(_matrix(x, width), routes, length2)
        return pa.StructArray.from_arrays([pa.array(d.argmin(axis=1), pa.int32()), pa.array(d.min(axis=1))], ["route", "far"])

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def route_distances(x: pa.Array) -> pa.Array:
        return pa.array(list(_distance(_matrix(x, width), routes, length2)), pa.list_(pa.float64()))

    items = staged(items.withColumn("r", nearest_route("vector")).select("vec_id", "vector", "r.route", "r.far"), "routed")
    # A routing object's vectors are dealt over as many pages as they fill.
    pages = items.groupBy("route").agg(F.count(F.lit(1)).alias("n"), F.max("far").alias("radius")).select(
        "route", "radius", F.ceil(F.col("n") / PAGE).cast("int").alias("pages")).collect()
    shape = spark.createDataFrame(pages, "route int, radius double, pages int")
    blocks = -(-n_queries // BLOCK)
    paged = items.join(F.broadcast(shape), "route").select(
        "route", F.pmod(F.xxhash64("vec_id"), F.col("pages")).cast("int").alias("page"), "vec_id", "vector",
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asked = asked.withColumns({"far": route_distances("vector"), "block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")})
    asked = staged(asked, "routed-queries")

    def search(page: pa.Table, block: pa.Table) -> pa.Table:
        if not page.num_rows or not block.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        tree = Page(page["vec_id"].to_numpy(), _matrix(page["vector"], width), length2)
        ids = block["vec_id"].to_numpy()
        query, other, score = tree.search(ids, _matrix(block["vector"], width), block["bound"].to_numpy().copy(), k)
        return pa.table({"query_id": ids[query], "vec_id": other, "score": score})

    def searched(rows: DataFrame) -> DataFrame:
        keys = ["route", "page", "block"]
        return paged.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(search, out)

    targets = F.array(*[F.struct(F.lit(p.route).alias("route"), F.lit(p.radius).alias("radius"), F.lit(p.pages).alias("pages")) for p in pages])
    reach = asked.select("*", F.explode(targets).alias("t")).select("vec_id", "vector", "far", "block", "t.*").withColumn(
        "least", F.get("far", F.col("route")) - F.col("radius"))
    home_page = F.pmod(F.xxhash64("vec_id"), F.col("pages")).cast("int")
    nearest = asked.withColumn("t", F.array_min(F.transform(targets, lambda t: F.struct(F.get("far", t["route"]).alias("d"), t.alias("t"))))["t"])
    home = nearest.select("vec_id", "vector", "block", "t.route", "t.pages").select(
        "vec_id", "vector", "block", "route", home_page.alias("page"), F.lit(float("-inf")).alias("bound"))
    first = staged(searched(home), "first-results")
    bounds = first.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").cast("double").alias("s")).where(F.col("n") >= k)
    rest = (
        reach.join(bounds.select(F.col("query_id").alias("vec_id"), "s"), "vec_id", "left")
        .withColumn("bound", F.coalesce("s", F.lit(float("-inf"))))
        .where((F.col("least") <= 0) | (F.col("least") * F.col("least") * (1 - 1e-6) <= square + F.lit(length2) - 2 * F.col("bound")))
        .join(nearest.select("vec_id", F.col("t.route").alias("home")).distinct(), "vec_id")
        .select("vec_id", "vector", "block", "route", "bound", "home", home_page.alias("home_page"),
                F.explode(F.sequence(F.lit(0), F.col("pages") - 1)).alias("page"))
        .where((F.col("route") != F.col("home")) | (F.col("page") != F.col("home_page"))))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.union(searched(rest)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
