"""Exact top-k search by inner product with M-trees.

Inner products have no triangle inequality, distances do. One more component
that brings all stored vectors to the same length turns the largest inner
product into the smallest distance. Each shard of the vectors is held in an
M-tree: pages of vectors around a centre, with the radius that covers them, and
pages of pages. A search visits the pages with the lowest possible distance
first and stops when no page left can hold a better vector. The stored distance
of a page from its parent's centre often rules it out without another
computation.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dayline.llm.scratch import stored

#: Rounding in distances is far below this share of the lengths involved.
_SLACK = 1e-7
#: Doubles hold whole numbers exactly up to here, and 64 bits up to there.
_EXACT, _LIMIT = 2.0 ** 52, 2.0 ** 62
#: Blocks of queries that one task looks up in a shard.
BLOCKS_A_TASK = 4


@dataclass
class Page:
    """A node: vectors ``first`` to ``last`` of the shard lie within ``radius`` of ``centre``."""

    centre: np.ndarray
    radius: float
    first: int
    last: int
    from_parent: float = 0.0
    pages: list[Page] = field(default_factory=list)


class MetricTree:
    """An M-tree over whole-number vectors, bulk-loaded by splitting around distant centres."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, page_rows: int = 256, fan_out: int = 8) -> None:
        exact, vectors = vectors, vectors.astype(np.float64)
        squares = np.einsum("ij,ij->i", vectors, vectors)
        self.reach = float(squares.max(initial=0))
        self.order = np.arange(len(ids))
        self.points = np.column_stack([vectors, np.sqrt(self.reach - squares)]).astype(np.float64)
        self.page_rows, self.fan_out = page_rows, fan_out
        self.root = self._page(0, len(ids), None)
        self.ids, self.vectors = ids[self.order], vectors[self.order]
        self.exact = exact[self.order] if self.reach >= _EXACT else None

    def _scores(self, page: Page, query: np.ndarray) -> np.ndarray:
        """Inner products with the page's vectors, as whole numbers held within 64 bits."""
        near = self.vectors[page.first:page.last] @ query.astype(np.float64)
        if self.exact is None and float(query.astype(np.float64) @ query) < _EXACT:
            return near.astype(np.int64)
        whole = self.vectors[page.first:page.last].astype(np.int64) if self.exact is None else self.exact[page.first:page.last]
        return np.where(np.abs(near) < _LIMIT, whole @ query, np.where(near < 0, -_LIMIT, _LIMIT).astype(np.int64))

    def _page(self, first: int, last: int, parent: np.ndarray | None) -> Page:
        own = self.points[self.order[first:last]]
        centre = own.mean(0) if len(own) else np.zeros(self.points.shape[1])
        away = np.linalg.norm(own - centre, axis=1)
        page = Page(centre, float(away.max(initial=0)), first, last, 0.0 if parent is None else float(np.linalg.norm(centre - parent)))
        if last - first <= self.page_rows or page.radius == 0:
            return page
        seeds = [int(away.argmax())]
        nearest = np.linalg.norm(own - own[seeds[0]], axis=1)
        group = np.zeros(len(own), int)
        for i in range(1, min(self.fan_out, -(-len(own) // self.page_rows))):
            seeds.append(int(nearest.argmax()))
            distance = np.linalg.norm(own - own[seeds[-1]], axis=1)
            group[distance < nearest] = i
            nearest = np.minimum(nearest, distance)
        order = np.argsort(group, kind="stable")
        self.order[first:last] = self.order[first:last][order]
        ends = first + np.cumsum(np.bincount(group))
        page.pages = [self._page(int(a), int(b), centre) for a, b in zip([first, *ends[:-1]], ends, strict=True) if b > a]
        return page

    def search(self, query: np.ndarray, k: int, but: int) -> list[tuple[int, int]]:
        """The ``k`` best (score, id), without the vector ``but``; equal scores by smaller id."""
        point = np.append(query.astype(np.float64), 0.0)
        length = float(point @ point)
        best: list[tuple[float, int]] = []  # the worst first
        limit, slack = np.inf, _SLACK * (1 + np.sqrt(length + self.reach))
        distance = float(np.linalg.norm(point - self.root.centre))
        queue = [(max(0.0, distance - self.root.radius), 0, distance, self.root)]
        count = 1
        while queue:
            least, _, distance, page = heapq.heappop(queue)
            if least > limit + slack:
                break
            if page.pages:
                for inner in page.pages:
                    if abs(distance - inner.from_parent) - inner.radius > limit + slack:
                        continue
                    own = float(np.linalg.norm(point - inner.centre))
                    if own - inner.radius <= limit + slack:
                        heapq.heappush(queue, (max(0.0, own - inner.radius), count, own, inner))
                        count += 1
                continue
            scores, ids = self._scores(page, query), self.ids[page.first:page.last]
            worth = np.flatnonzero((scores >= best[0][0]) & (ids != but)) if len(best) == k else np.flatnonzero(ids != but)
            if len(worth) > k:
                worth = worth[np.lexsort((ids[worth], -scores[worth]))[:k]]
            for i in worth:
                item = (scores[i], -int(ids[i]))
                if len(best) < k:
                    heapq.heappush(best, item)
                elif item > best[0]:
                    heapq.heapreplace(best, item)
            if len(best) == k:  # the distance at which the worst score found lies
                limit = np.sqrt(max(0.0, length + self.reach - 2 * float(best[0][0]))) + slack
        return [(int(s), -i) for s, i in sorted(best, reverse=True)]


def _packed(vectors: DataFrame, rows: int, salt: str) -> DataFrame:
    """``(part, ids, data)``: about ``rows`` vectors in one row, as little-endian integers."""
    parts = vectors.count() // rows + 1
    return (vectors.withColumn("part", F.pmod(F.xxhash64(F.lit(salt), "vec_id"), F.lit(parts)).cast("int"))
            .groupBy("part").applyInArrow(_pack, "part int, ids binary, data binary"))


def _pack(table: pa.Table) -> pa.Table:
    ids = table.column("vec_id").to_numpy()
    order = np.argsort(ids, kind="stable")
    data = np.array(table.column("vector").combine_chunks().values, np.int64).reshape(len(ids), -1)
    return pa.table({"part": pa.array([table.column("part")[0].as_py()], pa.int32()),
                     "ids": [ids[order].tobytes()], "data": [data[order].astype("<i8").tobytes()]})


def whole_vectors(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """``(vec_id, vector)`` with each component x as floor(scale * x).

    Rows without an id or vector, or with a component that is null or not
    finite, are left out, and so are vectors of another length than most.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    usable = embeddings.where(F.col("vec_id").isNotNull() & x.isNotNull() & finite & (F.size(x) > 0))
    size = usable.select(F.mode(F.size(x), deterministic=True)).first()[0] or 0
    return (usable.where(F.size(x) == size).select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(
        x, lambda v: F.floor(v.cast("double") * scale)).alias("vector")).dropDuplicates(["vec_id"]))


def nearest_by_product(vectors: DataFrame, queries: DataFrame, k: int = 20, shard_rows: int = 20_000, block_rows: int = 1_000) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` largest inner products of each query.

    ``vectors`` and ``queries`` are as :func:`whole_vectors` returns them. A
    query's own id is no candidate; scores beyond 2^62 count as 2^62; equal scores go by smaller id. With fewer
    candidates than ``k`` all are returned. Every block of queries meets every
    shard's tree; a query keeps ``k`` rows of each shard before they are merged.
    The blocks of one shard are dealt to several tasks. They are shuffled, since all
    of them together grow with the square of the vectors and would fill the driver.
    """
    shards = stored(_packed(vectors, shard_rows, "shard"), "shards")
    blocks = stored(_packed(queries, block_rows, "block"), "blocks")
    n_shards, n_deals = ((table.agg(F.max("part")).first()[0] or 0) // size + 1 for table, size in ((shards, 1), (blocks, BLOCKS_A_TASK)))
    shard, deal = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (n_shards, n_deals))
    held = shards.select("part", deal.alias("deal"), F.lit(False).alias("asks"), "ids", "data")
    asked = blocks.select(shard.alias("shard"), F.floor(F.col("part") / BLOCKS_A_TASK).cast("int").alias("deal"), F.lit(True).alias("asks"), "ids", "data")
    meeting = (held.union(asked).repartition(n_shards * n_deals, "part", "deal")
               .sortWithinPartitions("part", "deal", "asks"))  # a shard comes before those who ask it

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        built, tree = None, None
        for batch in batches:
            for row in range(len(batch)):
                part, _, asks, ids, data = (c[row].as_py() for c in batch.columns)
                ids = np.frombuffer(ids, np.int64)
                rows = np.frombuffer(data, "<i8").reshape(len(ids), -1)
                if not asks:
                    built, tree = part, MetricTree(ids, rows.astype(np.int64))
                elif built == part:
                    found = [(int(q), i, s) for q, v in zip(ids, rows, strict=True) for s, i in tree.search(v, k, int(q))]
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], names=["query_id", "vec_id", "score"])

    found = meeting.mapInArrow(run, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
