"""Approximate nearest neighbours: NN-descent builds a graph, queries walk it greedily.

The graph starts from random projections: vectors close along a random direction are cut
into small leaves and compared there. Then, round by round, Spark joins bring each vector's
neighbours together, and neighbours of neighbours that are nearer than the known ones
replace them. A query walks from its own neighbours to theirs until nothing nearer turns up.
Nearness is the inner product. Equal vectors are one node, however many there are.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.llm.common import stored

DEGREE = 40
TREES = 8
LEAF = 1_024
#: Neighbours that each leaf (at least) and each meeting may add to a node.
LEAF_NEAR, MEETING_NEAR = 12, 6
#: Vectors of one random partition that a task splits into leaves at a time.
BLOCK = 16_384
#: Rounds end when no more than this share of the links is new.
CONVERGED = 0.01
#: Neighbours that a node brings together in one round, its nearest and those that list it.
MEETING = 56
#: Nodes that a query keeps, and those whose neighbours it visits in one hop.
POOL, STEP = 64, 16
EDGES = "node long, other long, near float"


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """vec_id and vector of the rows that take part, all of the commonest length."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (df.select(df[id_col].alias("vec_id"), df[vector_col].cast("array<float>").alias("vector"))
            .filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0)))
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.filter(F.size("vector") == (usual.size if usual else 0))


def inner_product(a: str | Column, b: str | Column) -> Column:
    """Inner product of two float arrays in double precision."""
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), np.float16).reshape(len(vectors), -1).astype(np.float32)


def _nearest(ids: np.ndarray, matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest others of each row within one small set."""
    near = matrix @ matrix.T
    np.fill_diagonal(near, -np.inf)
    count = min(count, len(ids) - 1)
    best = np.argpartition(-near, count - 1, axis=1)[:, :count]
    return np.repeat(ids, count), ids[best].ravel(), np.take_along_axis(near, best, 1).ravel()


def _leaves(rows: np.ndarray, matrix: np.ndarray, rng: np.random.Generator) -> Iterator[np.ndarray]:
    """Halve a set of vectors at random directions until the parts are small."""
    if len(rows) <= LEAF:
        yield rows
        return
    a, b = matrix[rng.choice(rows, 2, replace=False)]
    order = np.argsort(matrix[rows] @ (a - b), kind="stable")
    yield from _leaves(rows[order[:len(rows) // 2]], matrix, rng)
    yield from _leaves(rows[order[len(rows) // 2:]], matrix, rng)


def _edges(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    node, other, near = (np.concatenate(c) for c in zip(*parts)) if parts else (np.empty(0, np.int64),) * 3
    return pa.record_batch({"node": pa.array(node, pa.int64()), "other": pa.array(other, pa.int64()), "near": pa.array(near, pa.float32())})


def _compare_leaves(least: int, degree: int):
    """Compare the vectors of each leaf; a node gets ``least`` neighbours or more."""
    def compared(ids: np.ndarray, matrix: np.ndarray) -> pa.RecordBatch:
        rng = np.random.default_rng(len(ids))
        count = max(LEAF_NEAR, least) if len(ids) > degree else degree
        return _edges([_nearest(ids[leaf], matrix[leaf], count) for leaf in _leaves(np.arange(len(ids)), matrix, rng) if len(leaf) > 1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, np.ndarray, np.ndarray]] = []
        for batch in batches:
            trees, ids, matrix = batch.column("tree").to_numpy(), batch.column("node").to_numpy(), _matrix(batch.column("vector"))
            for tree in np.unique(trees):
                if held and (held[0][0] != tree or sum(len(h[1]) for h in held) >= BLOCK):
                    yield compared(np.concatenate([h[1] for h in held]), np.concatenate([h[2] for h in held]))
                    held = []
                held.append((tree, ids[trees == tree], matrix[trees == tree]))
        if held:
            yield compared(np.concatenate([h[1] for h in held]), np.concatenate([h[2] for h in held]))
    return run


def _introduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the vectors that meet at a node; keep pairs nearer than the first one's farthest neighbour."""
    def met(table: pa.Table) -> pa.RecordBatch:
        hosts, ids, worst = (table[c].to_numpy() for c in ("host", "node", "worst"))
        matrix, parts = _matrix(table["vector"].combine_chunks()), []
        cuts = np.flatnonzero(np.diff(hosts)) + 1
        for low, high in zip([0, *cuts], [*cuts, len(hosts)]):
            if high - low > 1:
                node, other, near = _nearest(ids[low:high], matrix[low:high], MEETING_NEAR)
                better = near > np.repeat(worst[low:high], len(near) // (high - low))
                parts.append((node[better], other[better], near[better]))
        return _edges(parts)

    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        whole = int(np.searchsorted(held["host"].to_numpy(), held["host"][-1].as_py())) if len(held) else 0
        if whole:
            yield met(held.slice(0, whole))
            held = held.slice(whole)
    if held is not None and len(held):
        yield met(held)


def _top(edges: DataFrame, key: str, count: int, *order: Column) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return edges.withColumn("place", place).filter(F.col("place") <= count).drop("place")


def build_graph(nodes: DataFrame, least: int = LEAF_NEAR) -> DataFrame:
    """The approximate nearest neighbours (node, other, near) of each of the distinct vectors.

    ``nodes`` has node and vector. Each leaf gives a node ``least`` neighbours, so that it has
    links out of any smaller group of near copies. For vectors of unequal length, an added component makes
    all equally long, so that large inner products mean small distances.
    """
    size = nodes.agg(F.max(F.size("vector"))).first()[0] or 1
    longest = nodes.agg(F.max(inner_product("vector", "vector"))).first()[0] or 0.0
    lift = F.sqrt(F.greatest(F.lit(0.0), F.lit(longest) - inner_product("vector", "vector")))

    @F.arrow_udf("binary")
    def half_precision(vectors: pa.Array, lifts: pa.Array) -> pa.Array:
        flat = np.column_stack([vectors.flatten().to_numpy().reshape(-1, size), lifts.to_numpy()]) / max(longest, 1e-30) ** 0.5
        return pa.array([row.tobytes() for row in flat.astype(np.float16)], pa.binary())

    degree = max(DEGREE, least)
    rng = np.random.default_rng(7)
    directions = [F.array(*[F.lit(float(x)) for x in rng.normal(size=size)]) for _ in range(TREES)]
    light = stored(nodes.select("node", half_precision("vector", lift).alias("vector"),
                                F.array(*[inner_product("vector", d) for d in directions]).alias("along")), "vectors")
    trees = light.select("node", "vector", F.posexplode("along").alias("tree", "along"))
    nearest = (F.desc("near"), F.col("other"))
    graph = stored(_top(trees.repartitionByRange("tree", "along", "node").sortWithinPartitions("tree", "along").select("tree", "node", "vector")
                        .mapInArrow(_compare_leaves(least, degree), EDGES).dropDuplicates(["node", "other"]), "node", degree, *nearest), "neighbours")
    for turn in itertools.count():
        worst = graph.groupBy("node").agg(F.when(F.count("*") == degree, F.min("near")).otherwise(F.lit(-float("inf"))).cast("float").alias("worst"))
        meeting = graph.select(F.col("node").alias("host"), F.col("other").alias("node"), "near").union(
            graph.select(F.col("other").alias("host"), "node", "near"))
        meeting = _top(meeting.dropDuplicates(["host", "node"]), "host", MEETING, F.xxhash64("node", "host", F.lit(turn))).select("host", "node")
        found = (meeting.join(light.select("node", "vector").join(worst, "node"), "node")
                 .repartition("host").sortWithinPartitions("host").mapInArrow(_introduce, EDGES))
        links = (graph.select("node", "other", "near", F.lit(0).alias("new")).union(found.withColumn("new", F.lit(1)))
                 .groupBy("node", "other").agg(F.max("near").alias("near"), F.min("new").alias("new")))
        links = stored(_top(links, "node", degree, *nearest), "neighbours")
        graph = links.drop("new")
        if (links.agg(F.avg("new")).first()[0] or 0) <= CONVERGED:
            return graph


def _walk(starts: DataFrame, nodes: DataFrame, graph: DataFrame, count: int) -> DataFrame:
    """The nearest nodes (query, node, score) found from each query node.

    A hop visits the neighbours of the nearest nodes not yet visited; the walk ends when all
    that the query keeps have been. Queries that then have fewer are compared with all nodes.
    """
    other = nodes.select(F.col("node").alias("found"), F.col("vector").alias("found vector"))

    def scored(pairs: DataFrame) -> DataFrame:
        return (pairs.join(starts.select(F.col("node").alias("query"), "vector"), "query").join(other, F.col("node") == F.col("found"))
                .select("query", "node", inner_product("vector", "found vector").alias("score"), F.lit(False).alias("seen")))

    own = starts.select(F.col("node").alias("query"), "node")
    near = own.select("query").join(graph.select(F.col("node").alias("query"), F.col("other").alias("node")), "query")
    pool = stored(scored(own.union(near)), "search")
    while True:
        front = stored(_top(pool.filter("not seen"), "query", STEP, F.desc("score"), F.col("node")).select("query", "node"), "front")
        if front.isEmpty():
            break
        steps = front.join(graph, "node").select("query", F.col("other").alias("node")).distinct()
        fresh = scored(steps.join(pool, ["query", "node"], "left_anti"))
        marked = pool.join(front.withColumn("now", F.lit(True)), ["query", "node"], "left").select(
            "query", "node", "score", (F.col("seen") | F.col("now").isNotNull()).alias("seen"))
        pool = stored(_top(marked.union(fresh), "query", max(POOL, count), F.desc("score"), F.col("node")), "search")
    short = own.join(pool.groupBy("query").count().filter(F.col("count") >= count), "query", "left_anti").select("query")
    if short.isEmpty():
        return pool.select("query", "node", "score")
    whole = _top(scored(short.crossJoin(nodes.select("node"))), "query", count, F.desc("score"), F.col("node"))
    return pool.join(short, "query", "left_anti").unionByName(whole).select("query", "node", "score")


def nearest_neighbours(df: DataFrame, is_query: Column, count: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """Return query_id, rank (from 1), vec_id and score for the nearest found of each query.

    Queries are the rows for which ``is_query``, a condition on the column vec_id, holds;
    candidates are all rows with another id. Larger inner products are nearer; ties go to the
    smaller id. A query gets fewer rows only if there are fewer candidates. Vectors that are
    null, zero or of unusual length, that hold null or non-finite components, or that have a
    null id take no part; repeated rows count once. Other columns are ignored.
    """
    rows = stored(usable_vectors(df, id_col, vector_col).dropDuplicates(["vec_id"]), "vectors")
    same = Window.partitionBy("vector").orderBy("vec_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    members = stored(rows.withColumns({"node": F.first("vec_id").over(same), "place": F.row_number().over(same)})
                     .filter(F.col("place") <= count + 1), "distinct-vectors")
    nodes = members.filter("place = 1").select("node", "vector")
    queries = stored(rows.filter(is_query).join(nodes, "vector").select(F.col("vec_id").alias("query_id"), "node"), "queries")
    starts = nodes.join(queries.select("node").distinct(), "node", "left_semi")
    found = _walk(starts, nodes, build_graph(nodes, count + 1), count + 1)
    best = _top(found.join(members.select("node", "vec_id"), "node"), "query", count + 1, F.desc("score"), F.col("vec_id"))
    ranked = (queries.join(best, queries["node"] == best["query"]).filter("vec_id != query_id")
              .withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))))
    return ranked.filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
