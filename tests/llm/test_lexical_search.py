"""Ranked search against a plain loop over all documents and items."""

import math
import random
import re
from collections import Counter

from barwise.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(items, docs, k):
    counts = [(i, Counter(terms(text))) for i, text in docs]
    n_docs = sum(bool(c) for _, c in counts)
    length = sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        ranked = []
        for doc, c in counts:
            if not c:
                continue
            m = 10 + 90 * c.total() * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t])
            if score > 0:
                ranked.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, row[3], -row[0]) for rank, row in enumerate(sorted(ranked)[:k], 1)]
    return out


def run(spark, items, docs, k=10, partitions=4):
    got = lexical_search.search(spark.createDataFrame(items, "item_id long, text string"),
                                spark.createDataFrame(docs, "doc_id long, text string").repartition(partitions), k)
    return [tuple(r) for r in got.collect()]


def key(row):
    return tuple((v is None, v or 0) for v in row)


def test_equals_plain_loop_on_odd_texts(spark, monkeypatch):
    # Small tiles, so that items and vocabularies span several of them.
    monkeypatch.setattr(lexical_search, "_ITEMS", 3)
    monkeypatch.setattr(lexical_search, "_WIDTH", 5)
    monkeypatch.setattr(lexical_search, "_PIECE", 50)
    draw = random.Random(3)
    words = [f"w{k}" for k in range(40)] + ["Été", "\u0085x", "A_b", "İ", "x y"]
    docs = [(k, " ".join(draw.choices(words, k=draw.randint(0, 60)))) for k in range(300)]
    docs += [(300, None), (301, ""), (302, "--- !"), (None, "w1 w2 w3"), (303, "w1 w2 w3"), (303, "w1 w2 w3"),
             (304, "w5 " * 40_000)]
    docs += [(k, "w7 w8") for k in range(400, 430)]  # ties beyond the last rank
    items = [(k, " ".join(draw.choices(words, k=12))) for k in range(10)]
    items += [(10, None), (11, "nowhere"), (12, "w7 W8 w7"), (13, "w1 w2 w3")]
    assert sorted(run(spark, items, docs), key=key) == sorted(plain_search(items, docs, 10), key=key)


def test_repeated_items_are_one_and_empty_tables_stay_empty(spark):
    docs = [(1, "red apple"), (2, "green pear"), (3, "blue plum"), (4, "red pear")]
    assert run(spark, [(5, "red"), (5, "pear"), (5, "red")], docs) == run(spark, [(5, "red pear")], docs)
    assert [r[0] for r in run(spark, [(None, "plum"), (None, "plum")], docs)] == [None]
    assert run(spark, [], docs) == []
    assert run(spark, [(1, "red")], []) == []


def test_groups_of_items_give_the_same_ranks(spark, monkeypatch):
    docs = [(k, f"a{k % 7} b{k % 5} c{k % 3}") for k in range(200)]
    items = [(k, f"a{k % 7} b{k % 3}") for k in range(20)]
    whole = run(spark, items, docs)
    monkeypatch.setattr(lexical_search, "GROUP_TERMS", 10)
    assert sorted(run(spark, items, docs)) == sorted(whole)


def test_long_texts_are_read_in_pieces():
    text = "ab Cd" * 600_000
    assert lexical_search.term_counts(text.encode()) == {b"ab": 1, b"cdab": 599_999, b"cd": 1}
