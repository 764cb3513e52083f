"""Approximate nearest neighbours by inner product, over learned partitions.

Vectors near each other should lie in the same partition. On a bounded sample, a graph
links each vector to its nearest ones, and the graph is cut into parts of about equal
size with few links between them. A small classifier learns the part of a vector from
its entries and places every row. A second one learns which parts hold the nearest
rows of a query, which is then compared, exactly, with all rows of the most probable
ones (Dong et al., "Learning Space Partitions for Nearest Neighbor Search", 2020).

How many parts a query visits is set by measured recall: the fewest for which sample
queries that neither classifier has seen find the wanted share of their neighbours.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from reelhouse.llm.blocks import stored
from reelhouse.llm.vectors import matrix

SAMPLE = 6000
"""Most distinct vectors that the partitions are learned from."""


def _top(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the ``k`` largest values of each row, in no order."""
    return np.argpartition(-scores, k - 1, axis=1)[:, :k] if k < scores.shape[1] else np.tile(np.arange(scores.shape[1]), (len(scores), 1))


def _neighbours(queries: np.ndarray, rows: np.ndarray, k: int, same: bool = False) -> np.ndarray:
    """For each query its ``k`` rows of largest inner product; ``same`` leaves out the query's own row."""
    found = []
    for a in range(0, len(queries), 1000):
        scores = queries[a:a + 1000] @ rows.T
        if same:
            scores[np.arange(len(scores)), a + np.arange(len(scores))] = -np.inf
        found.append(_top(scores, k))
    return np.concatenate(found)


def cut_graph(links: np.ndarray, parts: int, rng: np.random.Generator, rounds: int = 40, slack: float = 1.1) -> np.ndarray:
    """Cuts a graph, given as each node's linked nodes, into parts of at most ``slack`` times the mean size.

    Parts grow from a random order along the links. Then nodes move, those that gain
    most first, to the part that holds most of their links, as long as it has room.
    """
    n, k = links.shape
    most = int(np.ceil(slack * n / parts))
    source, target = np.repeat(np.arange(n), k), links.ravel()
    source, target = np.concatenate([source, target]), np.concatenate([target, source])
    part = np.empty(n, np.int64)
    part[rng.permutation(n)] = np.arange(n) % parts
    for _ in range(rounds):
        held = np.bincount(source * parts + part[target], minlength=n * parts).reshape(n, parts)
        best = held.argmax(axis=1)
        gain = held[np.arange(n), best] - held[np.arange(n), part]
        size, moved = np.bincount(part, minlength=parts), 0
        for i in np.argsort(-gain + rng.random(n) * 0.5):
            if gain[i] <= 0:
                break
            if size[best[i]] < most and rng.random() < 0.7:
                size[part[i]] -= 1
                size[best[i]] += 1
                part[i], moved = best[i], moved + 1
        if not moved:
            break
    return part


def _features(x: np.ndarray) -> np.ndarray:
    """Direction and length of each vector, and a constant."""
    length = np.linalg.norm(x, axis=1, keepdims=True)
    return np.hstack([x / length * np.sqrt(x.shape[1]), length / (1 + length), np.ones_like(length)])


def fit_classifier(x: np.ndarray, shares: np.ndarray, rng: np.random.Generator, steps: int = 600, decay: float = 1e-3) -> np.ndarray:
    """Weights of a softmax classifier whose probabilities come near ``shares``, by Adam on batches."""
    weights = np.zeros((x.shape[1], shares.shape[1]))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        batch = rng.integers(0, len(x), 512)
        scores = x[batch] @ weights
        found = np.exp(scores - scores.max(axis=1, keepdims=True))
        slope = x[batch].T @ (found / found.sum(axis=1, keepdims=True) - shares[batch]) / len(batch) + decay * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights -= 0.05 * (1 - step / (steps + 1)) * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return weights


@dataclass
class Partitions:
    """Where rows lie, which parts a query visits first, and how many it visits."""

    place: np.ndarray
    route: np.ndarray
    visits: int

    def part_of(self, x: np.ndarray) -> np.ndarray:
        return (_features(x) @ self.place).argmax(axis=1)[:, None]

    def parts_for(self, x: np.ndarray) -> np.ndarray:
        return _top(_features(x) @ self.route, self.visits)


def learn_partitions(sample: np.ndarray, parts: int = 16, near: int = 20, recall: float = 0.97, seed: int = 7) -> Partitions:
    """Learns partitions from the rows of ``sample``; a small sample gives fewer parts."""
    rng = np.random.default_rng(seed)
    sample = sample[rng.permutation(len(sample))]
    parts, near = max(1, min(parts, len(sample) // (4 * near))), min(near, len(sample) - 1)
    if parts == 1:
        nothing = np.zeros((sample.shape[1] + 2, 1))
        return Partitions(nothing, nothing, 1)
    links = _neighbours(sample, sample, near, same=True)
    x = _features(sample)
    place = fit_classifier(x, np.eye(parts)[cut_graph(links, parts, rng)], rng)
    part = (x @ place).argmax(axis=1)
    shares = np.stack([np.bincount(p, minlength=parts) for p in part[links]]) / near
    tried = len(sample) // 5
    route = fit_classifier(x[tried:], shares[tried:], rng)
    order = np.argsort(-(x[:tried] @ route), axis=1)
    reached = np.cumsum(np.take_along_axis(shares[:tried], order, axis=1), axis=1).mean(axis=0)
    return Partitions(place, route, min(parts, 1 + int(np.searchsorted(reached, recall))))


def _comparer(width: int, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Compares the queries of a group with its rows and keeps the ``k`` best rows of each, ties to smaller keys."""

    def compare(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found, scores = [], []
        if queries.num_rows and rows.num_rows:
            rows = rows.sort_by("key")
            q, x, keys = matrix(queries["vector"], width), matrix(rows["vector"], width), rows["key"].to_numpy()
            longest, step = np.linalg.norm(x, axis=1).max(), max(1, 4_000_000 // len(keys))
            for a in range(0, len(q), step):
                rough = q[a:a + step] @ x.T
                least = np.partition(rough, -k, axis=1)[:, -k] if k < len(keys) else np.full(len(rough), -np.inf)
                # A matrix product may round equal rows apart, so near ties are compared again, each in the same way.
                line, at = np.nonzero(rough >= (least - 1e-12 * longest * np.linalg.norm(q[a:a + step], axis=1))[:, None])
                exact = (q[a + line] * x[at]).sum(axis=1)
                order = np.lexsort((at, -exact, line))
                line, at, exact = line[order], at[order], exact[order]
                first = np.searchsorted(line, np.arange(len(rough) + 1))
                for b, e in zip(first[:-1], np.minimum(first[:-1] + k, first[1:])):
                    found.append(keys[at[b:e]])
                    scores.append(exact[b:e])
        asked = queries["query"] if found else pa.array([], pa.int64())
        return pa.table({"query": asked, "key": pa.array(found, pa.list_(pa.int64())), "score": pa.array(scores, pa.list_(pa.float64()))})

    return compare


def _slices(placed: DataFrame, most: int, parts: int) -> Column:
    """How many slices of at most about ``most`` rows the part of a row has; one for a part that ``placed`` has no row of."""
    sizes = {r["part"]: -(-r["count"] // most) for r in placed.groupBy("part").count().collect()}
    return F.element_at(F.array(*[F.lit(sizes.get(p, 1)) for p in range(parts)]), F.col("part") + 1)


def _with_parts(vectors: DataFrame, width: int, choose: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Repeats each row for every ``part`` that ``choose`` gives for its vector."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = choose(matrix(batch.column("vector"), width))
            again = batch.take(pa.array(np.repeat(np.arange(batch.num_rows), part.shape[1])))
            yield pa.RecordBatch.from_arrays([*again.columns, pa.array(part.ravel().astype(np.int32))], names=[*again.schema.names, "part"])

    return vectors.mapInArrow(add, StructType([*vectors.schema.fields, StructField("part", IntegerType())]))


def find_nearest(rows: DataFrame, queries: DataFrame, k: int = 20, parts: int = 16, recall: float = 0.97, block_bytes: int = 32 << 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` rows with the largest inner product found.

    Both tables have ``vec_id`` and ``vector``, an array of finite numbers of one length,
    not all of them zero; other columns are ignored, and a repeated row counts once. A
    query isn't compared with the row of its own id. Scores are in double precision;
    ties go to the smaller id. A query gets fewer rows where the parts that it visits
    hold fewer; a table too small to learn from has one part.

    Equal vectors are compared once. Of each, the smallest ``k + 1`` ids are kept, since
    no list can hold more. Parts are compared in slices of about ``block_bytes``.
    """
    spark, wanted = rows.sparkSession, k + 1
    rows, queries = (t.where("vec_id is not null").select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")) for t in (rows, queries))
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    smallest = rows.distinct().withColumn("place", place).where(F.col("place") <= wanted)
    distinct = stored(smallest.groupBy("vector").agg(F.min("vec_id").alias("key"), F.collect_list("vec_id").alias("ids")), "distinct-vectors")
    asked = stored(queries.groupBy("vector").agg(F.min("vec_id").alias("query")), "distinct-queries")
    count, one = distinct.count(), distinct.first()
    if one is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width, most = len(one["vector"]), max(1, block_bytes // (8 * len(one["vector"])))
    drawn = distinct.where(F.rand(11) < 1.5 * SAMPLE / count).orderBy(F.xxhash64("key")).limit(SAMPLE).select("vector").toArrow()
    learned = learn_partitions(matrix(drawn["vector"], width), parts, k, recall)

    placed = stored(_with_parts(distinct.select("key", "vector"), width, learned.part_of), "placed-vectors")
    routed = stored(_with_parts(asked, width, learned.parts_for), "routed-queries")
    of_rows, of_queries = (_slices(t, most, learned.place.shape[1]) for t in (placed, routed))
    own, every = lambda n, key: F.pmod(F.xxhash64(key), n).cast("int"), lambda n: F.explode(F.sequence(F.lit(0), n.cast("int") - 1))
    left = routed.withColumn("query_slice", own(of_queries, "query")).withColumn("row_slice", every(of_rows))
    right = placed.withColumn("row_slice", own(of_rows, "key")).withColumn("query_slice", every(of_queries))
    group = ("part", "query_slice", "row_slice")
    compared = left.groupBy(*group).cogroup(right.groupBy(*group)).applyInArrow(_comparer(width, wanted), "query long, key array<long>, score array<double>")

    def best(pairs: str, first: str, second: str) -> Column:
        """The first rows of all lists of a query, by falling score, then by id."""
        listed = F.flatten(F.collect_list(F.transform(pairs, lambda p: F.struct((-p[first]).alias("less"), p[second].alias("id")))))
        return F.slice(F.sort_array(listed), 1, wanted).alias("best")

    keys = compared.withColumn("pairs", F.arrays_zip("score", "key")).groupBy("query").agg(best("pairs", "score", "key"))
    found = keys.select("query", F.explode("best").alias("b")).select("query", F.col("b.less").alias("less"), F.col("b.id").alias("key"))
    found = found.join(distinct.select("key", "ids"), "key").withColumn("pairs", F.transform("ids", lambda i: F.struct((-F.col("less")).alias("score"), i.alias("key"))))
    lists = stored(found.groupBy("query").agg(best("pairs", "score", "key")).join(asked, "query"), "nearest")
    others = F.slice(F.filter("best", lambda b: b["id"] != F.col("vec_id")), 1, k)
    return queries.distinct().join(lists, "vector").select(F.col("vec_id").alias("query_id"), F.posexplode(others).alias("at", "b")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("b.id").alias("vec_id"), (-F.col("b.less")).alias("score"))
