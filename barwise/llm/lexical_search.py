"""Rank documents for text queries by exact integer term scores.

Every document is scored for every item by dense matrix products: a tile of items
has a compact vocabulary of its own, and a block of documents becomes a matrix of term
impacts over that vocabulary. Products run in double precision over so few terms
at a time that every partial sum is a whole number below 2^53, so scores are
exact; parts are added as 64-bit integers. A task keeps the best documents of each
item, ties included, and returns no more than those.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.text import short_batches
from barwise.session import materialize

# A term is a run of ASCII letters, digits and characters beyond ASCII, with A-Z as a-z.
_FOLD = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
_PIECE = 1 << 20

# Items are searched in groups of about so many terms, whose vocabulary every task holds.
GROUP_TERMS = 1 << 20
_ITEMS = 128
_DOCUMENTS = 512
# A weight is below 45,000 for any 64-bit number of documents and an impact at most
# 1,000,000, so sums over so many terms stay below 2^53.
_WIDTH = 1 << 13

_DOCUMENTS_WITH_TERMS, _ALL_TERMS = -1, -2


def term_counts(text: bytes | None) -> Counter[bytes]:
    """How often each term occurs in a text, read in pieces that end between terms."""
    plain = (text or b"").translate(_FOLD)
    counts: Counter[bytes] = Counter()
    start = 0
    while start < len(plain):
        stop = plain.find(b" ", start + _PIECE)
        stop = len(plain) if stop < 0 else stop
        counts.update(plain[start:stop].split())
        start = stop
    return counts


def weight(documents: int, holders: int) -> int:
    """Weight of a term that ``holders`` of the documents have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


class Tiles:
    """Weights of some items' terms, in tiles of items with compact vocabularies."""

    def __init__(self, item: np.ndarray, term: np.ndarray, weights: np.ndarray, items: int):
        self.items, self.terms, self.parts = items, len(weights), []
        for first in range(0, items, _ITEMS):
            inside = (item >= first) & (item < first + _ITEMS)
            used = np.unique(term[inside])
            for at in range(0, len(used), _WIDTH):
                columns = used[at:at + _WIDTH]
                held = inside & np.isin(term, columns)
                self.parts.append((slice(first, min(first + _ITEMS, items)), columns, item[held] - first,
                                   np.searchsorted(columns, term[held]), weights[term[held]]))

    def scores(self, document: np.ndarray, term: np.ndarray, impact: np.ndarray, documents: int) -> np.ndarray:
        """Score of each document (row) for each item from the impacts of its terms."""
        total = np.zeros((documents, self.items), np.int64)
        place = np.full(self.terms, -1)
        for tile, columns, item, column, value in self.parts:
            place[columns] = np.arange(len(columns))
            at = place[term]
            place[columns] = -1
            impacts = np.zeros((documents, len(columns)))
            impacts[document[at >= 0], at[at >= 0]] = impact[at >= 0]
            weights = np.zeros((len(columns), tile.stop - tile.start))
            weights[column, item] = value
            total[:, tile] += (impacts @ weights).astype(np.int64)
        return total


class Best:
    """The ``k`` best documents seen so far for each item, ties to the smaller id."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items, np.int64)
        self.item, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))
        self.nameless = np.zeros(0, bool)

    def add(self, scores: np.ndarray, ids: np.ndarray, nameless: np.ndarray) -> None:
        document, item = np.nonzero(scores >= self.least)
        item = np.concatenate([self.item, item])
        score = np.concatenate([self.score, scores[document, item[len(self.item):]]])
        ids = np.concatenate([self.id, ids[document]])
        nameless = np.concatenate([self.nameless, nameless[document]])
        order = np.lexsort((ids, nameless, -score, item))
        starts = np.searchsorted(item[order], np.arange(len(self.least)))
        rank = np.arange(len(order)) - starts[item[order]]
        last = order[rank == self.k - 1]
        self.least[item[last]] = score[last]
        order = order[rank < self.k]
        self.item, self.score, self.id, self.nameless = item[order], score[order], ids[order], nameless[order]


def search(items: DataFrame, docs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores for each item: ``item_id``,
    ``rank`` (from 1), ``doc_id`` and ``score``, equal scores by ascending doc_id.

    ``items`` has ``item_id`` and ``text``, ``docs`` has ``doc_id`` and ``text``; other
    columns are ignored. A document's score for an item sums, over the item's distinct
    terms, the term's weight (rare terms weigh more) times its impact in the document
    (which grows with occurrences and shrinks with the document's length against the
    mean). Only scores above 0 count, so an item may have fewer than ``k`` documents.

    Null and empty texts have no terms. Rows with one item_id, or with none, are one
    item with the terms of all. Repeated documents each take a rank; documents without
    doc_id come after others of equal score. Empty tables give an empty result.
    Texts may have any length.
    """
    def distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0), batch.column(1), strict=True):
                terms = list(term_counts(text.as_py()))
                yield pa.record_batch({"item_id": pa.array([item.as_py()] * len(terms), pa.int64()),
                                       "term": pa.array(terms, pa.binary())})

    asked = materialize(items.select(F.col("item_id").cast("long"), F.col("text").cast("binary"))
                        .mapInArrow(distinct_terms, "item_id long, term binary").distinct(), "item-terms")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    groups = 1 + asked.count() // GROUP_TERMS
    found = []
    with short_batches(docs.sparkSession):
        for group in range(groups):
            held = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).toArrow()
            found.append(materialize(_found(held, texts, k), "found"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _found(asked: pa.Table, texts: DataFrame, k: int) -> DataFrame:
    """The best documents of each partition for the items of one group."""
    items, terms = (asked[c].combine_chunks().dictionary_encode(null_encoding="encode") for c in asked.column_names)
    vocabulary = {term: place for place, term in enumerate(terms.dictionary.to_pylist())}
    names = items.dictionary

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(len(vocabulary) + 2, np.int64)  # the last two count documents and all terms
        for batch in batches:
            for text in batch.column(1):
                counts = term_counts(text.as_py())
                holders[[vocabulary[t] for t in counts if t in vocabulary]] += 1
                holders[_DOCUMENTS_WITH_TERMS] += bool(counts)
                holders[_ALL_TERMS] += counts.total()
        held = np.flatnonzero(holders)
        yield pa.record_batch({"term": held, "n": holders[held]})

    totals = texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    holders = np.zeros(len(vocabulary) + 2, np.int64)
    holders[totals["term"].to_numpy()] = totals["n"].to_numpy()
    documents, length = int(holders[_DOCUMENTS_WITH_TERMS]), int(holders[_ALL_TERMS])
    weights = np.array([weight(documents, n) for n in holders[:len(vocabulary)].tolist()], np.float64)
    tiles = Tiles(items.indices.to_numpy(), terms.indices.to_numpy(), weights, len(names))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(names), k)
        for batch in batches:
            for start in range(0, batch.num_rows, _DOCUMENTS):
                part = batch.slice(start, _DOCUMENTS)
                document, term, often, longer = [], [], [], []
                for row, text in enumerate(part.column(1)):
                    counts = term_counts(text.as_py())
                    held = [(vocabulary[t], n) for t, n in counts.items() if t in vocabulary]
                    document += [row] * len(held)
                    term += [t for t, _ in held]
                    often += [n for _, n in held]
                    longer += [10 + 90 * counts.total() * documents // max(length, 1)] * len(held)
                tf, m = np.array(often, np.int64), np.array(longer, np.int64)
                impact = 1_000_000_000 * tf // (1000 * tf + 8 * m)
                scores = tiles.scores(np.array(document, np.int64), np.array(term, np.int64), impact, part.num_rows)
                ids = part.column(0)
                best.add(scores, ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False))
        yield pa.record_batch({"item_id": names.take(pa.array(best.item)), "score": best.score,
                               "doc_id": pa.array(best.id, mask=best.nameless)})

    return texts.mapInArrow(rank, "item_id long, score long, doc_id long")
