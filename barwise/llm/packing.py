"""Packing documents into training sequences by swap-based local search.

Pieces are dealt by hash to groups of bounded size, each packed in a task of its own;
a group wastes less than one sequence. Within a group every piece goes to the fullest
sequence with room, then the emptiest sequence trades documents with fuller ones until
it is empty. Each trade moves tokens from an emptier to a fuller sequence, so the sum of
squared fills grows and the search ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.llm import tokens

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 4096
PATIENCE = 32


def document_pieces(docs: DataFrame, vocabulary: str, length: int = SEQUENCE_TOKENS, end: int = 0) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``; others are ignored) and cut documents
    longer than ``length`` so that only the first piece is shorter.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (tokens before it), ``length``
    and ``ids`` (little-endian unsigned 32-bit). Each document ends with token
    ``end``; a null or empty text is that token alone. Repeated rows stay.
    """
    names = ["doc_id", "piece", "start", "length", "ids"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 64):
                rows = []
                part = batch.slice(first, 64)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    ids = np.append(tokens.token_ids(vocabulary, text), end).astype("<u4")
                    stop = len(ids) % length or length
                    for piece, at in enumerate(range(stop, len(ids) + 1, length)):
                        start = max(0, at - length)
                        rows.append((doc_id, piece, start, at - start, ids[start:at].tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, kind) for v, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def expected_pieces(docs: DataFrame, length: int = SEQUENCE_TOKENS) -> int:
    """About how many pieces ``docs`` makes, at four bytes a token."""
    rows, size = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    return rows + (size or 0) // (4 * length)


def pack(pieces: DataFrame, expected: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (``doc_id``, ``piece``,
    ``length`` of 1 to ``capacity``, and any others, which stay).

    ``expected``, the rough number of pieces, sets how many groups are packed side by
    side, so that a group's size is bounded whatever the length of documents. Pieces of
    a sequence lie end to end from offset 0. An empty table stays empty.
    """
    groups = 1 + expected // GROUP_PIECES
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    names = pieces.columns

    def place(key: tuple, table: pa.Table) -> pa.Table:
        table = table.select(names).sort_by([("doc_id", "ascending"), ("piece", "ascending"), ("length", "ascending")])
        sequence, offset = fill(table["length"].to_numpy(), capacity)
        ids = (key[0].as_py() << 32) + sequence
        return table.append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offset))

    # Pieces of one long document spread over groups, and so do rows without an id.
    group = F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(groups))
    return pieces.withColumn("_group", group).groupBy("_group").applyInArrow(place, schema)


def assemble(packed: DataFrame) -> DataFrame:
    """The training sequences: ``sequence_id``, ``doc_ids`` in order and ``ids``."""
    held = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(held.alias("held")).select(
        "sequence_id", F.col("held.doc_id").alias("doc_ids"),
        F.aggregate("held.ids", F.lit(b""), lambda all_, ids: F.concat(all_, ids)).alias("ids"))


def fill(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece."""
    home = best_fit(lengths, capacity)
    trade(lengths, home, capacity)
    order = np.argsort(home, kind="stable")
    ends = np.cumsum(lengths[order])
    firsts = np.flatnonzero(np.diff(home[order], prepend=-1))
    before = np.repeat(ends[firsts] - lengths[order][firsts], np.diff(np.append(firsts, len(order))))
    offset = np.empty(len(order), np.int64)
    offset[order] = ends - lengths[order] - before
    return home, offset


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Put each piece, longest first, into the fullest sequence with room for it."""
    home = np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0  # bit r of rooms: a sequence has room for exactly r more
    for k in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[k])
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            home[k] = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, home[k], opened = capacity, opened, opened + 1
        if room > need:
            by_room[room - need].append(int(home[k]))
            rooms |= 1 << (room - need)
    return home


def trade(lengths: np.ndarray, home: np.ndarray, capacity: int) -> None:
    """Empty sequences by moves and swaps, changing ``home`` in place.

    The emptiest sequence gives one piece, or two, to a fuller one and takes back
    a shorter piece or none, where that leaves least room. The search ends when no
    fewer sequences can hold the total, or ``PATIENCE`` sequences in a row, from the
    emptiest up, can give nothing.
    """
    if not len(lengths):
        return
    fills = np.bincount(home, weights=lengths).astype(np.int64)
    used, needed = len(fills), -(-int(lengths.sum()) // capacity)
    stuck: set[int] = set()
    while used > needed and len(stuck) < min(PATIENCE, used):
        ranked = np.where(fills > 0, fills, capacity + 1)
        ranked[list(stuck)] = capacity + 1
        giver = int(np.argmin(ranked))
        own = np.flatnonzero(home == giver)
        first, second = np.triu_indices(len(own))
        sizes = lengths[own[first]] + np.where(first == second, 0, lengths[own[second]])
        # What a taker could hold in place of one of its pieces, or beside them all.
        takers = np.flatnonzero((fills >= fills[giver]) & (fills < capacity) & (np.arange(len(fills)) != giver))
        swaps = np.flatnonzero((home != giver) & (fills[home] >= fills[giver]) & (fills[home] < capacity))
        back = np.concatenate([np.full(len(takers), -1), swaps])
        sequence = np.concatenate([takers, home[swaps]])
        returned = np.concatenate([np.zeros(len(takers), np.int64), lengths[swaps]])
        reach = capacity - fills[sequence] + returned
        order = np.argsort(reach, kind="stable")
        at = np.searchsorted(reach[order], sizes)
        found = order[np.minimum(at, len(order) - 1)] if len(order) else at
        fits = np.flatnonzero((at < len(order)) & (returned[found] < sizes)) if len(order) else []
        if not len(fits):
            stuck.add(giver)
            continue
        gift = fits[np.argmax(sizes[fits] - returned[found[fits]])]
        taker, given = int(sequence[found[gift]]), [own[first[gift]], own[second[gift]]]
        moved = int(sizes[gift] - returned[found[gift]])
        home[given] = taker
        if back[found[gift]] >= 0:
            home[back[found[gift]]] = giver
        fills[taker] += moved
        fills[giver] -= moved
        used -= int(fills[giver] == 0)
        stuck.clear()
    home[:] = np.unique(home, return_inverse=True)[1]
