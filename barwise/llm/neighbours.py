"""Exact nearest neighbours by a block matrix join of quantised vectors.

Queries and candidates meet block by block. In a block, products of int8 codes give
each inner product within a known error; only pairs that can still be among a query's
nearest are computed from the original vectors, in double precision, and kept in a
heap for each query. Blocks return at most ``k`` rows a query.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 8192
_TILE = 2048
_EXACT = 1024  # so many products of int8 codes sum exactly in single precision
_PAIRS = 1 << 18


def usable(vector: str) -> Column:
    """Whether a vector is there, finite and not zero."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


class Codes:
    """int8 codes of the rows of a matrix, with what their rounding loses."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float64)
        self.scale = np.abs(self.vectors).max(axis=1) / 127
        self.codes = np.rint(self.vectors / self.scale[:, None]).astype(np.int8)
        rounded = self.codes * self.scale[:, None]
        self.length = np.sqrt((rounded ** 2).sum(axis=1))
        self.lost = np.sqrt(((self.vectors - rounded) ** 2).sum(axis=1))


def bounds(queries: Codes, candidates: Codes, tile: slice) -> tuple[np.ndarray, np.ndarray]:
    """Inner products of all pairs from the codes, and how far off each can be."""
    product = 0.0
    for at in range(0, queries.codes.shape[1], _EXACT):
        part = slice(at, at + _EXACT)
        product = product + (queries.codes[:, part].astype(np.float32)
                             @ candidates.codes[tile, part].astype(np.float32).T).astype(np.float64)
    near = product * queries.scale[:, None] * candidates.scale[None, tile]
    length, lost = candidates.length[tile], candidates.lost[tile]
    off = queries.length[:, None] * lost + queries.lost[:, None] * (length + lost)
    return near, off + 1e-9 * (queries.length[:, None] * length + off)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products row by row, summed in the order of the components, so that
    equal vectors have equal scores wherever they are computed."""
    total = np.zeros(len(a))
    for k in range(a.shape[1]):
        total += a[:, k] * b[:, k]
    return total


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> Iterator[tuple[int, int, float]]:
    """The ``k`` nearest of a block for each query: query id, id and score."""
    asked, held = Codes(queries), Codes(vectors)
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    worst = np.full(len(query_ids), -np.inf)
    for at in range(0, len(ids), _TILE):
        tile = slice(at, at + _TILE)
        near, off = bounds(asked, held, tile)
        own = query_ids[:, None] == ids[None, tile]
        low = np.where(own, -np.inf, near - off)
        if low.shape[1] > k:
            worst = np.maximum(worst, np.partition(low, low.shape[1] - k, axis=1)[:, low.shape[1] - k])
        rows, columns = np.nonzero(~own & (near + off >= worst[:, None]))
        for first in range(0, len(rows), _PAIRS):
            r, c = rows[first:first + _PAIRS], columns[first:first + _PAIRS] + at
            scores = inner_products(asked.vectors[r], held.vectors[c])
            edges = np.flatnonzero(np.diff(r, prepend=-1, append=-1))
            for begin, end in zip(edges[:-1], edges[1:], strict=True):
                q = int(r[begin])
                found = zip(scores[begin:end].tolist(), (-ids[c[begin:end]]).tolist(), strict=True)
                heaps[q] = heapq.nlargest(k, [*heaps[q], *found])
                if len(heaps[q]) == k:
                    worst[q] = max(worst[q], heaps[q][-1][0])
    for query, heap in zip(query_ids.tolist(), heaps, strict=True):
        for score, minus_id in heap:
            yield query, -minus_id, score


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. The
    result has ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, nearest
    first and ties to the smaller vec_id. Candidates with the query's vec_id are its
    own and left out. Vectors that are null, zero, or hold a null or non-finite
    component take no part, nor do rows without vec_id; vectors meet those of their
    own dimension. Repeated query rows count once, repeated candidates as often as
    they occur. Empty tables give an empty result.
    """
    def ready(table: DataFrame) -> DataFrame:
        return table.where(F.col("vec_id").isNotNull() & usable("embedding")).select(
            F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))

    asked, held = ready(queries).dropDuplicates(["vec_id"]), ready(candidates)
    query_blocks = 1 + asked.count() // QUERY_BLOCK
    candidate_blocks = 1 + held.count() // CANDIDATE_BLOCK

    def own_block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")

    def every_block(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    tiles = asked.select("*", F.lit(True).alias("asks"), own_block(query_blocks).alias("i"),
                         every_block(candidate_blocks).alias("j")).union(
        held.select("*", F.lit(False).alias("asks"), every_block(query_blocks).alias("i"),
                    own_block(candidate_blocks).alias("j"))).withColumn("dimension", F.size("embedding"))

    def search(key: tuple, table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids = table["vec_id"].to_numpy()
        vectors = table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), key[2].as_py())
        rows = list(search_block(ids[asks], vectors[asks], ids[~asks], vectors[~asks], k)) \
            if asks.any() and not asks.all() else []
        return pa.table({"query_id": pa.array([r[0] for r in rows], pa.int64()),
                         "vec_id": pa.array([r[1] for r in rows], pa.int64()),
                         "score": pa.array([r[2] for r in rows], pa.float64())})

    found = tiles.groupBy("i", "j", "dimension").applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
