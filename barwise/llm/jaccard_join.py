"""Near-duplicate groups: an exact Jaccard join on word shingles.

Sets are compared only when they share a signature. Signatures partition and
enumerate the shingle domain so that two sets within the allowed difference must
share at least one:

* Sizes fall into bands. A band allows at most ``k`` differing shingles between
  two sets similar enough to be linked.
* Shingles are dealt to ``groups`` by their fingerprint, so some group holds at
  most ``k // groups`` of the differences. Each group is dealt again to parts, and
  a signature is made for each choice of parts that leaves so many out.

Documents of a band connected through shared signatures form a family. Inside a family
short sketches are compared first: a shingle changes one cell of a sketch, so sets whose
sketches differ in more cells than linked sets have differing shingles are apart. Only
texts that this leaves together travel, once as a rule, and are compared exactly. Both
happen in blocks of bounded size, and what leaves a block is a forest of its links instead of all pairs. Copies
with equal sets count as one node throughout, so a document copied a million times costs
no more than one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.components import connected_components, joined
from barwise.llm.fingerprints import mix, shingle_set
from barwise.llm.text import short_batches
from barwise.session import materialize

# A task compares texts of about this weight with as many others; a text weighs its
# shingles and ``_TEXT``, so that short texts don't become too many.
BLOCK = 1 << 19
_TEXT = 128
# A large family's sketches are dealt to blocks of at most so many bytes.
_SKETCH_BLOCK = 1 << 24
_ROOM_SHINGLES = 1 << 16
# Signatures gather until each room gets about so many, or there are so many in all.
_ROOM_SIGNATURES = 128
_HELD_SIGNATURES = 1 << 22
_COLUMNS = 1024
# Numbers that a comparison of all texts in a task holds at a time.
_PAIRS = 1 << 20
# Sketches are compared so many by so many.
_TILE = 256


class Scheme(NamedTuple):
    """How one size band turns a set into signatures."""

    largest: int
    groups: int
    parts: int
    spare: int
    choices: np.ndarray  # one column for each choice of parts


@lru_cache(maxsize=4096)
def scheme(band: int, percent: int) -> Scheme:
    """Signature scheme of a band for sets at least ``percent`` % similar.

    ``spare`` groups more than needed are made, so that sets within reach agree
    in more than ``spare`` groups. A set whose empty choices touch no more groups
    than that needs no signature for them: it also agrees elsewhere.
    """
    largest = band_start(band + 1) - 1
    differing = most_differing(2 * largest, percent)
    if differing == 0:
        return Scheme(largest, 1, 1, 0, np.ones((1, 1), np.uint64))
    if differing <= 6:
        groups, spare, left_out, parts = 1, 0, differing, differing + 2
    else:
        spare = max(1, differing // 24)
        groups, left_out, parts = differing // 2 + 1 + spare, 1, 3
    kept = list(combinations(range(parts), parts - left_out))
    choices = np.zeros((parts, len(kept)), np.uint64)
    for column, chosen in enumerate(kept):
        choices[list(chosen), column] = 1
    return Scheme(largest, groups, parts, spare, choices)


def most_differing(size: int, percent: int) -> int:
    """How many shingles two linked sets of together ``size`` shingles don't share, at most."""
    return size * (100 - percent) // (100 + percent)


@lru_cache(maxsize=4096)
def band_start(band: int) -> int:
    """Smallest set size of a band; each band is a quarter wider than the last."""
    size = 1
    for _ in range(band):
        size = max(size + 1, size * 5 // 4)
    return size


def band_of(size: int) -> int:
    band = 0
    while band_start(band + 1) <= size:
        band += 1
    return band


def bands_of(size: int, percent: int) -> list[int]:
    """Bands in which a set of this size is compared: its own, and the next ones if
    a set there can still be similar enough."""
    bands = [band_of(size)]
    while size * 100 >= band_start(bands[-1] + 1) * percent:
        bands.append(bands[-1] + 1)
    return bands


def signatures(shingles: np.ndarray, percent: int) -> list[np.ndarray]:
    """Signatures of a set for each of its bands."""
    spread = mix(shingles)
    found = []
    for band in bands_of(len(shingles), percent):
        s = scheme(band, percent)
        slot = ((spread >> np.uint64(32)) % np.uint64(s.groups * s.parts)).astype(np.int64)
        sums = np.zeros(s.groups * s.parts, np.uint64)
        np.add.at(sums, slot, spread)
        sums = sums.reshape(s.groups, s.parts)
        filled = np.bincount(slot, minlength=s.groups * s.parts).reshape(s.groups, s.parts)
        chosen = sums @ s.choices
        empty = filled.astype(np.uint64) @ s.choices == 0
        place = np.arange(chosen.size, dtype=np.uint64).reshape(chosen.shape)
        keys = mix(chosen + mix(place + np.uint64((band + 1) << 40)))
        if np.count_nonzero(empty.any(axis=1)) <= s.spare:
            keys = keys[~empty]
        found.append(keys.ravel())
    return found


def sketches(shingles: np.ndarray, percent: int) -> list[bytes]:
    """Sketch of a set for each of its bands, one byte a cell. Each shingle counts in
    one cell, so two sets differ in no more cells than shingles."""
    spread = mix(shingles + np.uint64(1))
    found = []
    for band in bands_of(len(shingles), percent):
        cells = 8 + most_differing(2 * band_start(band + 1), percent) // 4 * 8
        sums = np.bincount(((spread >> np.uint64(32)) % np.uint64(cells)).astype(np.int64), spread & np.uint64(0xFFFF), cells)
        found.append((sums.astype(np.int64) & 255).astype(np.uint8).tobytes())
    return found


def set_key(shingles: np.ndarray) -> int:
    """One fingerprint for a whole set."""
    return int(mix(np.array([mix(shingles + np.uint64(len(shingles))).sum()], np.uint64)).view(np.int64)[0])


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Columns ``doc_id``, ``n_shingles`` and ``component_id`` for every row of
    ``docs`` (columns ``doc_id`` and ``text``; others are ignored).

    A document's set holds its distinct runs of ``words`` words, A-Z taken as a-z;
    fewer words are one run. Two documents are linked when their sets' intersection
    is at least ``percent`` % of their union. ``component_id`` is the smallest
    doc_id that links reach. Null, empty or blank texts have no shingles and link
    to nothing. A row without doc_id gets its group's component_id, or null if no
    row of the group has a doc_id. Repeated rows stay, an empty table stays empty.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _portions(batch):
                sets = [shingle_set(text.as_py(), words) for text in part["text"]]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["mark"], pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
                     pa.array([bands_of(len(s), percent) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                     pa.array([sketches(s, percent) if len(s) else [] for s in sets], pa.list_(pa.binary()))],
                    names=["doc_id", "mark", "n_shingles", "node", "bands", "sketches"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        nodes, found, held = [], [], 0
        for batch in batches:
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), words)
                node = set_key(shingles) if len(shingles) else None
                if node is not None and node not in seen:
                    seen.add(node)
                    # A set is a node of its own in each band, so families don't span sizes.
                    for band, keys in zip(bands_of(len(shingles), percent), signatures(shingles, percent), strict=True):
                        found.append(keys)
                        nodes.append(np.full(len(keys), node ^ band))
                        held += len(keys)
                if held >= min(rooms * _ROOM_SIGNATURES, _HELD_SIGNATURES):
                    yield packed(np.concatenate(nodes), np.concatenate(found), rooms)
                    nodes, found, held = [], [], 0
        if held:
            yield packed(np.concatenate(nodes), np.concatenate(found), rooms)

    # Texts and ids together name a row, as an id can be missing.
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), F.xxhash64("text").alias("mark"))
    with short_batches(docs.sparkSession):
        members = materialize(texts.mapInArrow(
            measure, "doc_id long, mark long, n_shingles long, node long, bands array<long>, sketches array<binary>"), "members")
        weight = members.agg(F.sum(F.col("n_shingles") + _TEXT)).first()[0] or 0
        rooms = 1 + weight // _ROOM_SHINGLES
        candidates = texts.mapInArrow(sign, "room long, signatures binary, nodes binary").groupBy("room").applyInArrow(
            meet, "a long, b long")
        families = materialize(connected_components(candidates), "families")
    tasks = 1 + weight // BLOCK
    close = materialize(connected_components(close_in_families(members, families, tasks, percent)), "close")
    groups = connected_components(linked_in_families(texts, members, close, tasks, words, percent)).withColumnRenamed(
        "component", "top")

    placed = members.select("doc_id", "n_shingles", "node").join(groups, "node", "left").withColumn(
        "top", F.coalesce("top", "node"))
    named = placed.where("node is not null").groupBy("top").agg(F.min("doc_id").alias("component_id"))
    return placed.join(named, "top", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def packed(nodes: np.ndarray, found: np.ndarray, rooms: int) -> pa.RecordBatch:
    """Signatures and their nodes, as one row for each room they meet others in.

    A signature that several of the nodes have is sent once, for the smallest of
    them; each other one is tied to that node by a signature of just the two. So
    however many texts share a signature, few rows meet in its room.
    """
    node, low, first = _least(nodes, found)
    tie, one = np.unique(mix(mix(node[~first].view(np.uint64)) + low[~first].view(np.uint64)), return_index=True)
    keys = np.concatenate([np.sort(found)[first], tie, tie])
    nodes = np.concatenate([node[first], node[~first][one], low[~first][one]])
    room = (keys >> np.uint64(32)) % np.uint64(rooms)
    order = np.argsort(room, kind="stable")
    used, starts = np.unique(room[order], return_index=True)
    ends = np.append(starts, len(order))

    def rows(values: np.ndarray) -> pa.Array:
        return pa.Array.from_buffers(pa.binary(), len(used), [
            None, pa.py_buffer((ends * values.itemsize).astype(np.int32)), pa.py_buffer(values)])

    # A room holds so few signatures that half their bits tell them apart.
    return pa.RecordBatch.from_arrays(
        [pa.array(used.astype(np.int64)), rows(keys[order].astype(np.uint32)), rows(nodes[order])],
        names=["room", "signatures", "nodes"])


def meet(table: pa.Table) -> pa.Table:
    """Candidate links of one room: every node that shares a signature hangs below
    the signature's smallest node."""
    found = np.frombuffer(b"".join(table["signatures"].to_pylist()), np.uint32)
    node, low, _ = _least(np.frombuffer(b"".join(table["nodes"].to_pylist()), np.int64), found)
    apart = node != low
    return pa.table({"a": node[apart], "b": low[apart]}).group_by(["a", "b"]).aggregate([])


def _least(nodes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """In the order of keys: nodes, the smallest node with the same key, and whether
    the row is its key's first."""
    order = np.lexsort((nodes, keys))
    nodes, keys = nodes[order], keys[order]
    first = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
    return nodes, nodes[first][np.cumsum(first) - 1], first


def root_blocks(weight: Column) -> Column:
    """Blocks for the sketches of a component: the root of how many ``BLOCK`` would give, so
    that a sketch is sent to few of them, unless they would outgrow a task."""
    return F.greatest(F.ceil(F.sqrt(weight / BLOCK)), F.ceil(weight / _SKETCH_BLOCK))


def dealt(nodes: DataFrame, weight: Column, tasks: int,
          blocks: Callable[[Column], Column] = lambda weight: F.ceil(weight / BLOCK)) -> DataFrame:
    """Add ``room``, ``i`` and ``j`` to nodes with a ``component``, so that each two nodes
    of a component meet in a task.

    Small components share one of ``tasks`` rooms by chance. One heavier than ``BLOCK`` is
    dealt to as many blocks as ``blocks`` says for its weight, and each two of them meet in a
    room of their own.
    """
    sizes = nodes.groupBy("component").agg(blocks(F.sum(weight)).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = F.when(F.col("blocks") == 1, F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))).otherwise(
        F.transform(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: k != F.col("block")),
                    lambda k: F.struct(F.least(k, "block").alias("i"), F.greatest(k, "block").alias("j"))))
    room = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(tasks))).otherwise(F.col("component"))
    return nodes.join(sizes, "component").withColumn("block", block).select(
        *nodes.columns, room.alias("room"), F.explode(pairs).alias("pair")).select("*", "pair.i", "pair.j").drop("pair")


def _components(table: pa.Table) -> Iterator[pa.Table]:
    """The rows of each component, by node."""
    table = table.sort_by([("component", "ascending"), ("node", "ascending")])
    component = table["component"].to_numpy()
    bounds = [0, *(np.flatnonzero(component[1:] != component[:-1]) + 1).tolist(), len(component)]
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        yield table.slice(first, last - first)


def close_in_families(members: DataFrame, families: DataFrame, tasks: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect the nodes of each family whose sketches allow
    that they are similar enough."""
    speakers = members.where("node is not null").groupBy("node").agg(
        *[F.first(c).alias(c) for c in ("n_shingles", "bands", "sketches")])
    own = speakers.select("node", "n_shingles", F.explode(F.arrays_zip("bands", "sketches")).alias("of")).select(
        "node", "n_shingles", F.col("of.sketches").alias("sketch"), F.col("node").bitwiseXOR(F.col("of.bands")).alias("own"))
    placed = own.join(families.withColumnRenamed("node", "own"), "own").drop("own")

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        below, top = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        # Chance can tie sets of two bands together, whose sketches differ in length.
        lengths = pc.binary_length(table["sketch"])
        for part in (part for size in pc.unique(lengths) for part in _components(table.filter(pc.equal(lengths, size)))):
            nodes = part["node"].to_numpy()
            cells = np.frombuffer(b"".join(part["sketch"].to_pylist()), np.uint64).reshape(len(nodes), -1)
            root = joined(len(nodes), near_sketches(cells, part["n_shingles"].to_numpy(), percent))
            hung = root != np.arange(len(root))
            below.append(nodes[hung])
            top.append(nodes[root[hung]])
        return pa.table({"a": np.concatenate(below), "b": np.concatenate(top)})

    return dealt(placed, F.length("sketch") + _TEXT, tasks, root_blocks).groupBy("room", "i", "j").applyInArrow(compare, "a long, b long")


def near_sketches(cells: np.ndarray, sizes: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all pairs whose sketches (rows of ``cells``, eight cells to a number)
    differ in no more cells than two linked sets of their sizes can.

    Most pairs differ in too many of the first cells, so only the others are compared whole."""
    low = np.uint64(0x7F7F7F7F7F7F7F7F)

    def differing(one: np.ndarray, other: np.ndarray) -> np.ndarray:
        # The top bit of each byte tells whether the byte is not zero.
        both = one ^ other
        return np.bitwise_count(((both & low) + low | both) & ~low)

    columns = np.ascontiguousarray(cells.T)
    first = len(columns) * 5 // 8 + 1
    for i in range(0, len(cells), _TILE):
        for j in range(i, len(cells), _TILE):
            most = most_differing(sizes[i:i + _TILE, None] + sizes[None, j:j + _TILE], percent)
            count = np.zeros(most.shape, np.int32)
            for column in columns[:first]:
                count += differing(column[i:i + _TILE, None], column[None, j:j + _TILE])
            a, b = np.nonzero(count <= most)
            a, b = a[a + i < b + j], b[a + i < b + j]
            rest = differing(cells[a + i, first:], cells[b + j, first:]).sum(axis=1, dtype=np.int64)
            near = count[a, b] + rest <= most[a, b]
            yield a[near] + i, b[near] + j


def linked_in_families(texts: DataFrame, members: DataFrame, families: DataFrame, tasks: int,
                       words: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect the similar nodes of each family. One row of
    each node brings its text."""
    speakers = members.where("node is not null").groupBy("node").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "mark")).alias("of"), F.first("n_shingles").alias("n_shingles"))
    placed = dealt(speakers.select("node", "n_shingles", "of.doc_id", "of.mark").join(families, "node"),
                   F.col("n_shingles") + _TEXT, tasks).drop("n_shingles").withColumnRenamed("doc_id", "speaker")
    # Of equal texts without id, one is enough.
    texts = texts.where("doc_id is not null").union(texts.where("doc_id is null").distinct())
    held = texts.join(placed, F.col("doc_id").eqNullSafe(F.col("speaker")) & (texts["mark"] == placed["mark"])).select(
        "node", "component", "room", "i", "j", "text")

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        ends = []
        for part in _components(table):
            sets = {}
            for node, text in zip(part["node"].to_pylist(), part["text"], strict=True):
                if node not in sets:
                    shingles = shingle_set(text.as_py(), words)
                    if set_key(shingles) == node:
                        sets[node] = shingles
            ends += forest(list(sets), list(sets.values()), percent)
        return pa.table({"a": pa.array([a for a, _ in ends], pa.int64()),
                         "b": pa.array([b for _, b in ends], pa.int64())})

    return held.groupBy("room", "i", "j").applyInArrow(compare, "a long, b long")


def forest(nodes: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join every connected group of the given sets to its first node."""
    if len(nodes) < 2:
        return []
    sizes = np.array([len(s) for s in sets])

    def similar() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for first, both in shared_counts(sets):
            # The union of two sets has as many shingles as both together, less the shared ones.
            together = sizes[first:first + len(both), None] + sizes
            a, b = np.nonzero((100 + percent) * both.astype(np.int64) >= percent * together)
            yield a[a + first < b] + first, b[a + first < b]

    root = joined(len(nodes), similar())
    return [(nodes[k], nodes[root[k]]) for k in np.flatnonzero(root != np.arange(len(root)))]


def shared_counts(sets: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """How many shingles each set shares with every other (off the diagonal), for a few sets
    at a time: the place of the first and a row for each. Shingles of many sets are
    counted by a matrix product, those of few by listing the pairs they make."""
    n = len(sets)
    bounds = np.cumsum([0, *[len(s) for s in sets]])
    owner = np.repeat(np.arange(n), np.diff(bounds))
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    owner, shingles = owner[order], shingles[order]
    starts = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1])[:len(shingles)])
    holders = np.diff(np.append(starts, len(owner)))
    # For each shingle of each set, in the order of sets: its number among the distinct ones.
    kind = np.empty(len(order), np.int64)
    kind[order] = np.repeat(np.arange(len(starts)), holders)
    wide = (8 * holders > n) & (holders > 1)
    wide_starts, wide_holders = starts[wide], holders[wide]
    step = max(1, _PAIRS // n)
    for first in range(0, n, step):
        last = min(n, first + step)
        both = np.zeros((last - first, n), np.float32)
        own = kind[bounds[first]:bounds[last]]
        row = np.repeat(np.arange(last - first), np.diff(bounds[first:last + 1]))
        few = ~wide[own] & (holders[own] > 1)
        own, row = own[few], row[few]
        for count in np.unique(holders[own]).tolist():
            same = np.flatnonzero(holders[own] == count)
            for part in np.array_split(same, 1 + len(same) * count // _PAIRS):
                held = owner[starts[own[part]][:, None] + np.arange(count)]
                np.add.at(both.reshape(-1), (row[part, None] * n + held).ravel(), np.float32(1))
        for k in range(0, len(wide_starts), _COLUMNS):
            counts = wide_holders[k:k + _COLUMNS]
            column = np.repeat(np.arange(len(counts)), counts)
            within = np.arange(len(column)) - np.repeat(np.cumsum(counts) - counts, counts)
            holds = np.zeros((n, len(counts)), np.float32)
            holds[owner[np.repeat(wide_starts[k:k + _COLUMNS], counts) + within], column] = 1
            both += holds[first:last] @ holds.T
        yield first, both


def _portions(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)
