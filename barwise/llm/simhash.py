"""Near duplicates by SimHash: documents whose fingerprints differ in few bits.

Distinct fingerprints are put in Gray order over the whole corpus and cut into runs of
bounded size. What the fingerprints of a run share makes it a node at the top of one
hierarchical index; only runs whose nodes are close enough meet, and their own indexes
find the pairs. A fingerprint of any number of copies takes part once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.components import connected_components, joined
from barwise.llm.gray_index import GrayIndex, close_pairs, gray_rank, shared_bits
from barwise.llm.text import short_batches
from barwise.session import materialize

SEED = 42
# Fingerprints of a run; two runs meet in one task.
RUN = 1 << 16
_SHINGLES = 1 << 16


def fingerprint(text: bytes | None, words: int = 3) -> int:
    """SimHash of a text's runs of ``words`` words, A-Z taken as a-z: a bit is set if it
    is in more than half of their hashes. A shorter text is one run, one without words
    has fingerprint 0."""
    found = (text or b"").lower().split()
    if not found:
        return 0
    plain = b" ".join(found)
    stops = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.append(0, stops[:-1] + 1)
    width = min(words, len(found))
    count = len(found) - width + 1
    ones = np.zeros(64, np.int64)
    for k in range(0, count, _SHINGLES):
        spans = zip(starts[k:k + _SHINGLES].tolist(), stops[k + width - 1:k + width - 1 + _SHINGLES].tolist(), strict=False)
        hashes = np.array([xxhash.xxh64_intdigest(plain[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def gray_order(code: Column) -> Column:
    """A long that sorts codes in Gray order."""
    for step in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, step))
    return code.bitwiseXOR(F.lit(-2**63))


def similar_documents(docs: DataFrame, words: int = 3, reach: int = 2) -> DataFrame:
    """Columns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``
    for every row of ``docs`` (columns ``doc_id`` and ``text``; others are ignored).

    Documents are linked when their fingerprints differ in at most ``reach`` bits;
    ``component_id`` is the smallest doc_id that links reach. Null, empty and blank texts
    have fingerprint 0 and are linked like any other. A row without doc_id gets its
    group's component_id, null if no row of the group has a doc_id. Repeated rows stay,
    an empty table stays empty, and texts may have any length.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(text.as_py(), words) for text in batch.column(1)], np.uint64)
            yield pa.record_batch({"doc_id": batch.column(0), "code": codes.view(np.int64)})

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    with short_batches(docs.sparkSession):
        members = materialize(texts.mapInArrow(sign, "doc_id long, code long"), "fingerprints")
    codes = materialize(members.groupBy("code").agg(F.min("doc_id").alias("least")), "codes")
    groups = connected_components(close_codes(codes.select("code"), reach))
    placed = codes.join(groups, F.col("code") == F.col("node"), "left").select(
        "code", "least", F.coalesce("component", "code").alias("top"))
    named = placed.groupBy("top").agg(F.min("least").alias("component_id"))
    return members.join(placed.join(named, "top").select("code", "component_id"), "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def run_row(codes: np.ndarray) -> pa.RecordBatch:
    """A run of codes in Gray order, with the bits they share."""
    mask, pattern = shared_bits(codes, np.full(len(codes), 2**64 - 1, np.uint64), np.zeros(1, np.int64))
    place = gray_rank(codes[:1]) ^ np.uint64(1 << 63)
    return pa.record_batch({"run": codes[:1].view(np.int64), "place": place.view(np.int64), "mask": mask.view(np.int64),
                            "pattern": pattern.view(np.int64), "codes": pa.array([codes.tobytes()], pa.binary())})


def close_codes(codes: DataFrame, reach: int, size: int = RUN) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct 64-bit ``code`` values at most
    ``reach`` bits apart: enough of them to join every group, not each pair. ``size`` is
    the number of codes of a run."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(0, np.uint64)
        for batch in batches:
            held = np.concatenate([held, batch.column(0).to_numpy().view(np.uint64)])
            while len(held) >= size:
                yield run_row(held[:size])
                held = held[size:]
        if len(held):
            yield run_row(held)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [pa.Table.from_batches([batch]) for batch in batches]
        if not tables:
            return
        nodes = pa.concat_tables(tables).sort_by("place")
        runs = nodes["run"].to_numpy()
        index = GrayIndex(*(nodes[c].to_numpy().view(np.uint64) for c in ("pattern", "mask")))
        yield pa.record_batch({"i": runs, "j": runs})
        for a, b in close_pairs(index, index, reach):
            yield pa.record_batch({"i": runs[a], "j": runs[b]})

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, other in zip(batch.column(0), batch.column(1), strict=True):
                a, b = (np.frombuffer(side.as_buffer(), np.uint64) for side in (own, other))
                left = GrayIndex(a)
                if np.array_equal(a, b):
                    root = joined(len(a), close_pairs(left, left, reach))
                else:
                    a = np.concatenate([a, b])
                    root = joined(len(a), ((i, j + len(a) - len(b)) for i, j in close_pairs(left, GrayIndex(b), reach)))
                below = root != np.arange(len(root))
                yield pa.record_batch({"a": a[below].view(np.int64), "b": a[root[below]].view(np.int64)})

    spark = codes.sparkSession
    ordered = codes.select("code", gray_order(F.col("code")).alias("place")).repartitionByRange("place").sortWithinPartitions("place")
    runs = materialize(ordered.select("code").mapInArrow(
        cut, "run long, place long, mask long, pattern long, codes binary"), "runs")
    # The top of the index has one node for each run.
    pairs = runs.select("run", "place", "mask", "pattern").coalesce(1).mapInArrow(meet, "i long, j long")
    sides = [runs.select(F.col("run").alias(side), F.col("codes").alias(f"codes_{side}")) for side in "ij"]
    both = pairs.repartition(4 * spark.sparkContext.defaultParallelism).join(sides[0], "i").join(sides[1], "j")
    with short_batches(spark, 16):
        return materialize(both.select("codes_i", "codes_j").mapInArrow(link, "a long, b long"), "close-codes")
