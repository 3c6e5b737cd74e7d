"""Removal of long strings that occur more than once, with a logarithmic index family.

A string of ``LENGTH`` bytes is told by its anchor: the stretch of ``ANCHOR`` bytes in it
with the least fingerprint. Equal strings have equal anchors, and neighbouring strings
mostly share one, so a text becomes short runs of string starts with one anchor each. The
fingerprints of anchors, about one for a hundred bytes, are all the index holds.

The documents are split into batches, each with its own set of fingerprints. It is matched
with the sets of earlier batches for anchors found before, then joins them: two sets of
equal size merge into one of twice the size, so a fingerprint is rewritten only as often as
the index doubles. The index lasts for one run.

Runs with a repeated anchor are then judged exactly. Runs whose whole text recurs are
repeated at once; where texts differ around the anchor, the strings themselves are
compared, each distinct text once.

Passages of so many words, whatever their length in bytes, are found in the same way: a
text is written as one code of fixed width for each word, and strings of codes are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.fingerprints import running_sums, stretch_hashes, window_hashes, word_hashes, word_starts
from barwise.llm.text import let, short_batches
from barwise.session import materialize

LENGTH = 400
ANCHOR = 128
BATCHES = 4
ROOM_RUNS = 2048
_PIECE = 1 << 20
# Bytes of a word's code.
_CODE = 4
_SPANS = "array<struct<start:long,stop:long>>"
_SUFFIX = "ref long, anchor long, whole long, start long, strings int, periodic boolean"


def runs(text: bytes, length: int, anchor: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of neighbouring string starts that share an anchor, for each piece of a
    long text: anchor, fingerprint of the run's text, start, number of strings, and
    whether the anchor occurs again within the run."""
    for piece in range(0, len(text) - length + 1, _PIECE):
        data = np.frombuffer(text, np.uint8, min(_PIECE + length - 1, len(text) - piece), piece)
        sums = running_sums(data)
        hashes = window_hashes(sums, anchor)
        least, width, wanted = hashes, 1, length - anchor + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        same = least[1:] == least[:-1]
        first = np.flatnonzero(np.concatenate([[True], ~same]))
        count = np.diff(np.append(first, len(least)))
        # A run that goes on after its anchor has left on the left holds it again.
        again = np.flatnonzero(same & (hashes[:len(same)] == least[:-1]))
        periodic = np.zeros(len(first), bool)
        periodic[np.searchsorted(first, again, side="right") - 1] = True
        whole = stretch_hashes(sums, first, first + count + length - 1) + count.astype(np.uint64)
        yield least[first].view(np.int64), whole.view(np.int64), first + piece, count, periodic


def suffix_index(suffixes: DataFrame, batches: int) -> DataFrame:
    """Anchors (``anchor``) found more than once, from batch after batch."""
    levels: list[tuple[int, DataFrame]] = []
    found = []
    for batch in range(batches):
        own = suffixes.where(F.col("batch") == batch).groupBy("anchor").agg(
            F.count("*").alias("n"), F.max("periodic").alias("periodic"))
        array = materialize(own.sortWithinPartitions("anchor"), "suffixes")
        found.append(array.where("n > 1 or periodic").select("anchor"))
        found += [array.join(level, "anchor", "left_semi").select("anchor") for _, level in levels]
        size, merged = 1, array.select("anchor")
        while levels and levels[-1][0] == size:
            merged = merged.union(levels.pop()[1]).distinct()
            size *= 2
        if batch + 1 < batches:
            levels.append((size, materialize(merged.sortWithinPartitions("anchor"), "suffixes") if size > 1 else merged))
    return reduce(DataFrame.union, found).distinct()


def repeated_spans(texts: DataFrame, length: int = LENGTH, batches: int = BATCHES, anchor: int = ANCHOR) -> DataFrame:
    """Columns ``ref`` and ``spans`` (``start``, ``stop``; they may overlap) of the
    bytes in strings of ``length`` bytes that also start elsewhere.

    ``texts`` has ``ref`` (long) and ``content`` (binary). Rows with the same ref
    must have the same content; each is an occurrence.
    """
    anchor = min(anchor, length // 2)

    def find(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["ref", "anchor", "whole", "start", "strings", "periodic"]
        for part in parts:
            for first in range(0, part.num_rows, 256):
                rows = part.slice(first, 256)
                found = [[np.full(len(run[0]), ref), *run]
                         for ref, text in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist(), strict=True)
                         for run in runs(text, length, anchor)]
                if found:
                    columns = [np.concatenate(c) for c in zip(*found, strict=True)]
                    columns[4] = columns[4].astype(np.int32)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    with short_batches(texts.sparkSession):
        suffixes = materialize(texts.select("ref", "content").mapInArrow(find, _SUFFIX).withColumn(
            "batch", F.pmod("ref", F.lit(batches)).cast("int")), "suffixes")
    suspects = materialize(suffixes.join(suffix_index(suffixes, batches), "anchor", "left_semi"), "suspects")
    kinds = materialize(suspects.groupBy("anchor", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct("ref", "start", "strings", "periodic")).alias("one")), "kinds")
    copied = suspects.join(kinds.where("n > 1").select("anchor", "whole"), ["anchor", "whole"]).select(
        "ref", "start", (F.col("start") + F.col("strings") + length - 1).alias("stop"))

    # One run of each kind is compared with the other kinds of its anchor.
    varied = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.max("one.periodic").alias("periodic"))
    compared = kinds.join(varied.where("kinds > 1 or periodic").drop("periodic"), "anchor").select(
        "anchor", "kinds", "one.ref", "one.start", "one.strings", (F.col("n") == 1).alias("open"))
    wanted = compared.groupBy("ref").agg(F.collect_list(F.struct("anchor", "kinds", "start", "strings", "open")).alias("runs"))
    pieces = texts.join(wanted, "ref").select("ref", "content", F.explode("runs").alias("run")).select(
        "ref", "run.*", F.substring("content", F.col("run.start").cast("int") + 1, F.col("run.strings") + length - 1).alias("piece"))
    pieces = materialize(pieces, "pieces")
    differing = _shared_in_rooms(pieces.where(F.col("kinds") <= ROOM_RUNS), length).union(
        _shared_widely(pieces.where(F.col("kinds") > ROOM_RUNS), length))
    return copied.union(differing).groupBy("ref").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def repeated_passages(texts: DataFrame, words: int, batches: int = BATCHES) -> DataFrame:
    """Columns ``ref`` and ``passages``: the spans of ``repeated_spans`` for strings of
    ``words`` words (A-Z taken as a-z), counted in bytes of the words' codes."""

    def encode(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            codes = [word_hashes(text).astype(np.uint32).tobytes() for text in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(codes, pa.binary())], names=["ref", "content"])

    coded = texts.select("ref", "content").mapInArrow(encode, "ref long, content binary")
    return repeated_spans(coded, _CODE * words, batches, _CODE * words // 4).withColumnRenamed("spans", "passages")


def with_passages(text: bytes | None, spans: list, passages: list | None) -> list[tuple[int, int]] | None:
    """``spans`` of a text's bytes joined with its ``passages``, each with the white
    space after it."""
    if text is None or passages is None:
        return None
    borders = np.append(word_starts(text), len(text))
    # Codes cut by a border belong to words outside the passage.
    inside = [(borders[-(-p["start"] // _CODE)], borders[p["stop"] // _CODE]) for p in passages]
    both = np.array(sorted([(s["start"], s["stop"]) for s in spans] + inside), np.int64)
    reach = np.maximum.accumulate(both[:, 1])
    first = np.flatnonzero(np.concatenate([[True], both[1:, 0] > reach[:-1]]))
    return list(zip(both[first, 0].tolist(), reach[np.append(first[1:], len(both)) - 1].tolist(), strict=True))


def _shared_in_rooms(pieces: DataFrame, length: int) -> DataFrame:
    """Spans of the ``open`` pieces' strings found twice, comparing the pieces of an
    anchor, with those of others, in one task of bounded size."""
    rooms = 1 + pieces.count() // ROOM_RUNS

    def compare(table: pa.Table) -> pa.Table:
        hashes = [window_hashes(running_sums(np.frombuffer(p, np.uint8)), length) for p in table["piece"].to_pylist()]
        _, kind, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        twice = counts[kind] > 1
        ends = np.cumsum([len(h) for h in hashes])
        found = []
        for ref, start, is_open, first, last in zip(
                table["ref"].to_pylist(), table["start"].to_pylist(), table["open"].to_pylist(),
                [0, *ends[:-1]], ends, strict=True):
            if is_open and twice[first:last].any():
                edges = np.flatnonzero(np.diff(np.concatenate([[False], twice[first:last], [False]]).astype(np.int8)))
                found += [(ref, start + a, start + b + length - 1) for a, b in edges.reshape(-1, 2).tolist()]
        return pa.table({name: pa.array([row[k] for row in found], pa.int64())
                         for k, name in enumerate(["ref", "start", "stop"])})

    return pieces.withColumn("room", F.pmod(F.xxhash64("anchor"), F.lit(rooms))).groupBy("room").applyInArrow(
        compare, "ref long, start long, stop long")


def _shared_widely(pieces: DataFrame, length: int) -> DataFrame:
    """The same for anchors with too many pieces for one task: every string becomes a
    row, and rows are counted by fingerprint."""

    def strings(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = part.to_pydict()
            for ref, start, is_open, piece in zip(rows["ref"], rows["start"], rows["open"], rows["piece"], strict=True):
                hashes = window_hashes(running_sums(np.frombuffer(piece, np.uint8)), length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(hashes), ref)), pa.array(start + np.arange(len(hashes))),
                     pa.array(np.full(len(hashes), is_open)), pa.array(hashes.view(np.int64))],
                    names=["ref", "start", "open", "string"])

    rows = pieces.select("ref", "start", "open", "piece").mapInArrow(
        strings, "ref long, start long, open boolean, string long")
    twice = rows.groupBy("string").agg(F.count("*").alias("n")).where("n > 1")
    return rows.where("open").join(twice, "string", "left_semi").select(
        "ref", "start", (F.col("start") + length).alias("stop"))


def remove_repeats(docs: DataFrame, length: int = LENGTH, batches: int = BATCHES, words: int | None = None) -> DataFrame:
    """Add to ``docs`` (``doc_id``, ``text`` and any others) what is left of each text.

    Every byte of the UTF-8 text inside a string of ``length`` bytes that also starts
    anywhere else, in the same document or another, is removed; all strings are judged
    on the input. With ``words``, so is every passage of that many words that also
    starts elsewhere, with the white space after it. New columns: ``n_bytes``, ``n_removed``, ``n_spans`` (stretches
    removed) and ``kept`` (binary, the rest). Columns of these names are replaced. A
    null text is empty. All rows stay; repeated rows are copies of each other.
    """
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept")
    texts = docs.withColumn("_ref", F.xxhash64("doc_id", "text")).withColumn(
        "_content", F.coalesce(F.col("text").cast("binary"), F.lit(b"")))
    contents = texts.select(F.col("_ref").alias("ref"), F.col("_content").alias("content"))
    spans = repeated_spans(contents, length, batches)
    if words:
        spans = spans.join(repeated_passages(contents, words, batches), "ref", "full")
    marked = texts.join(spans, F.col("_ref") == F.col("ref"), "left").withColumn(
        "_spans", merged_spans(F.coalesce("spans", F.array().cast(_SPANS))))
    if words:
        # Only texts with passages are handed to Python. Spark moves a deterministic
        # function into the array functions below, where Python can't run.
        joined = F.udf(with_passages, _SPANS, useArrow=False).asNondeterministic()
        cut = F.when(F.col("passages").isNotNull(), F.col("_content"))
        marked = marked.withColumn("_joined", joined(cut, "_spans", "passages")).withColumn("_spans", F.coalesce("_joined", "_spans"))
    # The kept bytes lie between the removed stretches.
    stops = F.concat(F.transform("_spans", lambda s: s["start"]), F.array(F.col("n_bytes")))
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform("_spans", lambda s: s["stop"]))
    kept = F.aggregate(F.arrays_zip(starts.alias("start"), stops.alias("stop")), F.lit(b""), lambda rest, s: F.concat(
        rest, F.substring("_content", (s["start"] + 1).cast("int"), (s["stop"] - s["start"]).cast("int"))))
    return marked.withColumn("n_bytes", F.octet_length("_content").cast("long")).select(
        *docs.columns, "n_bytes",
        F.aggregate("_spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"]).alias("n_removed"),
        F.size("_spans").cast("long").alias("n_spans"),
        F.when(F.size("_spans") == 0, F.col("_content")).otherwise(kept).alias("kept"))


def merged_spans(spans: Column) -> Column:
    """Spans joined where they overlap or touch, in order. No span lies inside a
    later one, so each needs a look at its neighbours only."""

    def joined(held: Column) -> Column:
        starts = F.filter(held, lambda s, k: F.coalesce(s["start"] > F.get(held, k - 1)["stop"], F.lit(True)))
        stops = F.filter(held, lambda s, k: F.coalesce(F.get(held, k + 1)["start"] > s["stop"], F.lit(True)))
        return F.zip_with(starts, stops, lambda a, b: F.struct(a["start"].alias("start"), b["stop"].alias("stop")))

    return let(F.sort_array(spans), joined)
