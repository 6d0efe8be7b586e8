"""Exact top-k inner products by ball trees, one tree per shard of the vectors.

Queries visit a shard's tree from the root. A ball can hold no better match than its
centre's product plus the query's length times the radius, so balls below a query's
current k-th score are skipped, and the better child is visited first. Every query first
searches its own shard; the k-th score found there is the bar in all other shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paged_ingest.llm.common import read_table, stored

TOP = 20
SHARD_ROWS = 200_000
LEAF_ROWS = 512
QUERY_EVERY = 20
_LOW = np.iinfo(np.int64).min
_FAR = np.iinfo(np.int64).max


@dataclass
class Ball:
    """A node: rows ``start`` to ``stop`` of the shard, all within ``radius``."""
    start: int
    stop: int
    centre: np.ndarray
    radius: float
    first_id: int
    children: list[Ball] = field(default_factory=list)


class Shard:
    """A ball tree over one shard's vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.root = self._grow(0, len(ids))

    def _grow(self, start: int, stop: int) -> Ball:
        own = self.vectors[start:stop].astype(np.float64)
        centre = own.mean(axis=0)
        away = np.sqrt(((own - centre) ** 2).sum(axis=1))
        ball = Ball(start, stop, centre, float(away.max()), int(self.ids[start:stop].min()))
        if stop - start > LEAF_ROWS and ball.radius > 0:
            one = own[away.argmax()]
            two = own[((own - one) ** 2).sum(axis=1).argmax()]
            order = np.argsort(own @ (two - one), kind="stable") + start
            self.ids[start:stop], self.vectors[start:stop] = self.ids[order], self.vectors[order]
            middle = (start + stop) // 2
            ball.children = [self._grow(start, middle), self._grow(middle, stop)]
        return ball

    def search(self, own_ids: np.ndarray, queries: np.ndarray, bar: np.ndarray, k: int
               ) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of each query's best k here that reach its bar, best first;
        missing places have the lowest score."""
        best = np.full((len(queries), k), _LOW)
        found = np.full((len(queries), k), _FAR)
        wide = queries.astype(np.float64)
        norms = np.sqrt((wide ** 2).sum(axis=1))

        def bound(ball: Ball, rows: np.ndarray) -> np.ndarray:
            top = wide[rows] @ ball.centre + norms[rows] * ball.radius
            return np.floor(top + 1e-6 + 1e-9 * np.abs(top))

        def visit(ball: Ball, rows: np.ndarray) -> None:
            top, last = bound(ball, rows), best[rows, -1]
            rows = rows[(top >= bar[rows]) & ((top > last) | ((top == last) & (ball.first_id < found[rows, -1])))]
            if not len(rows):
                return
            if ball.children:
                left, right = ball.children
                first = bound(left, rows).sum() >= bound(right, rows).sum()
                for child in (left, right) if first else (right, left):
                    visit(child, rows)
                return
            for at in range(ball.start, ball.stop, LEAF_ROWS):
                part = slice(at, min(at + LEAF_ROWS, ball.stop))
                scores = products(queries[rows], self.vectors[part])
                ids = np.broadcast_to(self.ids[part], scores.shape)
                use = (scores >= bar[rows, None]) & (ids != own_ids[rows, None])
                scores = np.concatenate([best[rows], np.where(use, scores, _LOW)], axis=1)
                ids = np.concatenate([found[rows], np.where(use, ids, _FAR)], axis=1)
                order = np.lexsort((ids, ~scores), axis=1)[:, :k]
                best[rows] = np.take_along_axis(scores, order, axis=1)
                found[rows] = np.take_along_axis(ids, order, axis=1)

        visit(self.root, np.arange(len(queries)))
        return best, found


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products; floating point is used where it is exact."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if most < 2 ** 53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def _search(rows: DataFrame, k: int) -> DataFrame:
    """Search shards; ``rows`` holds vectors (``bar`` null) and queries. A shard's
    vectors come first, so queries stream past a finished tree."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, tree, ids, vectors = None, None, [], []
        for batch in batches:
            names = batch["shard"].to_numpy(zero_copy_only=False)
            query = batch["is_query"].to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.append(True, (np.diff(names) != 0) | (np.diff(query.astype(np.int8)) != 0)))
            for a, b in zip(cuts, [*cuts[1:], len(names)], strict=True):
                part = batch.slice(a, b - a)
                if names[a] != shard:
                    shard, tree, ids, vectors = names[a], None, [], []
                own = part["vec_id"].to_numpy()
                flat = part["vector"].flatten().to_numpy().reshape(len(own), -1)
                if not query[a]:
                    ids.append(own)
                    vectors.append(flat)
                    continue
                if tree is None and ids:
                    tree = Shard(np.concatenate(ids), np.concatenate(vectors))
                    ids, vectors = [], []
                if tree is None:
                    continue
                score, found = tree.search(own, flat, part["bar"].to_numpy(zero_copy_only=False), k)
                row, place = np.nonzero(found != _FAR)
                yield pa.RecordBatch.from_pydict({
                    "query_id": own[row], "vec_id": found[row, place], "score": score[row, place]})

    ordered = rows.repartition("shard").sortWithinPartitions("shard", "is_query")
    return ordered.mapInArrow(work, "query_id bigint, vec_id bigint, score bigint")


def best_matches(vectors: DataFrame, query: F.Column, k: int = TOP) -> DataFrame:
    """The ``k`` highest integer inner products of every row that ``query`` selects with
    all other rows: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Reads ``vec_id`` and ``vector`` (array of bigint). Ties go to the smaller id. Vectors
    of different lengths aren't compared. Rows that share an id count once (the
    smallest vector); rows with a null id or vector are left out.
    """
    rows = stored(vectors.where("vec_id is not null and vector is not null and size(vector) > 0")
                  .groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("_size", F.size("vector")),
                  "vectors")
    counts = rows.groupBy("_size").agg(F.count(F.lit(1)).alias("_n"))
    shards = counts.select("_size", F.ceil(F.col("_n") / SHARD_ROWS).cast("int").alias("_shards"))
    own = F.concat_ws("/", "_size", F.pmod(F.xxhash64("vec_id"), F.col("_shards")))
    placed = rows.join(F.broadcast(shards), "_size").withColumn("home", F.xxhash64(own))
    asked = placed.where(query)
    stay = placed.select(F.col("home").alias("shard"), F.lit(False).alias("is_query"), "vec_id", "vector",
                         F.lit(_LOW).alias("bar"))
    ask = F.lit(True).alias("is_query")
    near = stored(_search(stay.union(asked.select("home", ask, "vec_id", "vector", F.lit(_LOW))), k), "own_shard")
    bars = near.groupBy("query_id").agg(
        F.when(F.count(F.lit(1)) >= k, F.min("score")).otherwise(F.lit(_LOW)).alias("bar"))
    each = F.explode(F.transform(F.sequence(F.lit(0), F.col("_shards") - 1),
                                 lambda i: F.xxhash64(F.concat_ws("/", "_size", i))))
    others = (asked.where("_shards > 1").join(bars, asked["vec_id"] == bars["query_id"], "left")
              .select(each.alias("shard"), "home", "vec_id", "vector", F.coalesce("bar", F.lit(_LOW)).alias("bar"))
              .where("shard <> home").select("shard", ask, "vec_id", "vector", "bar"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.union(_search(stay.union(others), k)).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def whole_numbers(embedding: str) -> F.Column:
    """The vector with every component x as floor(64 x); null if it holds a null or a
    non-finite component."""
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(usable, F.transform(embedding, lambda x: F.floor(x.cast("double") * 64).cast("bigint")))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Best matches of every 20th embedding among all embeddings of a folder."""
    rows = read_table(spark, folder, "embeddings").select(
        F.col("vec_id").cast("bigint"), whole_numbers("embedding").alias("vector"))
    return best_matches(rows, F.col("vec_id") % QUERY_EVERY == 0)
