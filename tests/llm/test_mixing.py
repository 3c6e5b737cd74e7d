"""Mixing against plain apportionment loops, and exact sizes of small mixes."""

import heapq

import pytest
from pyspark.sql import functions as F

from barwise.llm import mixing

SCHEMA = "doc_id long, source string, size long, target string"


def plain_targets(sizes, weights=(1, 2, 3)):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    capped = set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        free = sum(weight[s] for s in names if s not in capped)
        target = {s: 3 * sizes[s] if s in capped else rest * weight[s] / free for s in names}
        over = {s for s in names if target[s] > 3 * sizes[s]}
        if not over:
            return target
        capped |= over


def plain_seats(votes, seats):
    won = dict.fromkeys(votes, 0)
    heap = [(-v, k) for k, v in votes.items() if v]
    heapq.heapify(heap)
    for _ in range(seats):
        _, k = heapq.heappop(heap)
        won[k] += 1
        heapq.heappush(heap, (-votes[k] / (2 * won[k] + 1), k))
    return won


@pytest.mark.parametrize("seats", [0, 1, 7, 40, 1001])
def test_seats_go_to_the_highest_quotients(spark, seats):
    votes = {k: float((k * 37) % 101) * (1 + 20 * (k == 3)) for k in range(25)}
    rows = spark.createDataFrame([(k, v, seats) for k, v in votes.items()], "party int, votes double, seats long")
    won = {r.party: r.won for r in mixing.apportion(rows, [], "party", "votes", "seats").collect()}
    assert won == plain_seats(votes, seats)


def test_targets_and_taken_words(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_DOCUMENTS", 40)
    rows = [(k, ["big", "é", "a", None, "tiny"][min(k % 9, 4)] if k % 9 < 5 else "big", (k * 7919) % 900, "clash")
            for k in range(900)] + [(5, "a", 100, "x"), (5, "a", 100, "x"), (None, "a", 50, "x"), (1000, "none", None, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix(docs)
    out = mixed.collect()
    assert len(out) == len(rows)
    sizes = {}
    for _, source, size, _ in rows:
        sizes[source] = sizes.get(source, 0) + (size or 0)
    expected = plain_targets(sizes)
    taken = dict.fromkeys(sizes, 0)
    for r in out:
        assert 0 <= r.taken <= 3 * r["size"]
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(expected[r.source])
        taken[r.source] += r.taken
    for source, words in taken.items():
        assert abs(words - expected[source]) <= 3 * mixing.BLOCK_WORDS
    assert sorted(map(str, out)) == sorted(map(str, mixing.mix(docs.repartition(5)).collect()))


def test_texts_hold_the_taken_words(spark):
    docs = spark.range(300).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 5).alias("source"),
        F.concat(F.when(F.col("id") % 3 == 0, " ").otherwise(""), F.array_join(F.transform(
            F.sequence(F.lit(1), F.col("id") % 60 + 1), lambda k: F.concat(F.lit("w"), k)), " \n")).alias("text"),
        (F.col("id") % 60 + 1).alias("size"))
    mixed = mixing.mix(docs)
    texts = mixing.taken_texts(mixed)
    words = {r.source: r.n for r in texts.groupBy("source").agg(F.sum(F.size(F.array_remove(
        F.split("text", r"\s+"), ""))).alias("n")).collect()}
    assert words == {r.source: r.n for r in mixed.groupBy("source").agg(F.sum("taken").alias("n")).collect()}


def test_empty_table(spark):
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).count() == 0
