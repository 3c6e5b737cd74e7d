"""Removal of repeated strings against a search of all strings."""

import random
from collections import Counter

import pytest

from barwise.llm import repeats

SCHEMA = "doc_id long, text string, kept string"


def plain_removal(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k:k + length] for d in data for k in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for k in range(len(d) - length + 1):
            if seen[d[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone, strict=True) if not g)))
    return out


@pytest.mark.parametrize(("length", "room"), [(40, 2048), (40, 2), (400, 2048)])
def test_matches_a_search_of_all_strings(spark, monkeypatch, length, room):
    monkeypatch.setattr(repeats, "ROOM_RUNS", room)
    monkeypatch.setattr(repeats, "_PIECE", 3 * length)
    rng = random.Random(length)

    def prose(n):
        return "".join(rng.choice("abcdeé \n") for _ in range(n))

    passage, page = prose(length * 2), prose(length * 9)
    texts = [None, "", "a" * (length - 1), "ab" * length, "x" * (3 * length), prose(length), page, page, page,
             prose(50) + passage + prose(70), passage[5:-9], passage[:length], passage + passage, "é" * length]
    for _ in range(12):
        cut = rng.randrange(len(page))
        texts.append(page[:cut] + "#" + page[cut + 1:])
        texts.append(prose(rng.randrange(90)) + passage[rng.randrange(length):] + prose(9))
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], SCHEMA)
    got = sorted(repeats.remove_repeats(docs, length).collect(), key=lambda r: r.doc_id)
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got] == plain_removal(texts, length)


def test_passages_match_a_search_of_all_words(spark):
    rng = random.Random(8)
    width = 12

    def words(n):
        return [rng.choice(["on", "é", "It", "a-b", "stone"]) + str(rng.randrange(50)) for _ in range(n)]

    passage = words(40)
    texts = [None, " \n", " ".join(passage), " ".join(["same"] * 30)]
    for _ in range(30):
        first = rng.randrange(30)
        texts.append(rng.choice(["", "  "]) + rng.choice([" ", "\n\n"]).join(
            words(rng.randrange(20)) + passage[first:first + rng.randrange(8, 30)] + words(rng.randrange(3))))
    split = [(t or "").lower().split() for t in texts]
    seen = Counter(tuple(s[k:k + width]) for s in split for k in range(len(s) - width + 1))
    want = [[w for k, w in enumerate(s) if not any(
        seen[tuple(s[j:j + width])] > 1 for j in range(max(0, k - width + 1), min(k, len(s) - width) + 1))] for s in split]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], SCHEMA)
    got = sorted(repeats.remove_repeats(docs, length=4000, words=width).collect(), key=lambda r: r.doc_id)
    assert [bytes(r.kept).decode().lower().split() for r in got] == want
    assert all(r.n_bytes - r.n_removed == len(r.kept) for r in got)


def test_repeated_rows_and_missing_ids(spark):
    text = "".join(chr(97 + k * k % 23) for k in range(700)) + "end"
    rows = [(1, text, "x"), (1, text, "x"), (None, text[3:], "x"), (None, None, "x")]
    got = repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.n_bytes, r.n_removed) for r in got) == [(0, 0), (700, 700), (703, 703), (703, 703)]


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
