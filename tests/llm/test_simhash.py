"""SimHash groups against comparing every two fingerprints."""

import random

import numpy as np
import xxhash

from barwise.llm import simhash
from barwise.llm.components import joined
from barwise.llm.gray_index import GrayIndex, close_pairs, gray_rank


def near_codes(draw, families=40, size=30):
    """Families of codes a few bits apart, and codes on their own."""
    codes = [draw.getrandbits(64) for _ in range(300)]
    for _ in range(families):
        code = draw.getrandbits(64)
        for _ in range(size):
            code ^= (1 << draw.randrange(64)) | (1 << draw.randrange(64))
            codes.append(code)
    return np.unique(np.array(codes, np.uint64))


def test_close_pairs_are_all_pairs():
    codes = near_codes(random.Random(2))
    codes = codes[np.argsort(gray_rank(codes))]
    apart = np.bitwise_count(codes[:, None] ^ codes)
    own = GrayIndex(codes)
    found = sorted((i, j) for a, b in close_pairs(own, own, 2) for i, j in zip(a.tolist(), b.tolist()))
    assert found == [(i, j) for i, j in np.argwhere(apart <= 2).tolist() if i < j]
    halves = GrayIndex(codes[:500]), GrayIndex(codes[500:])
    found = sorted((i, j) for a, b in close_pairs(*halves, 2) for i, j in zip(a.tolist(), b.tolist()))
    assert found == [(i, j) for i, j in np.argwhere(apart[:500, 500:] <= 2).tolist()]


def test_gray_neighbours_differ_in_one_bit():
    codes = np.arange(256, dtype=np.uint64)
    ordered = codes[np.argsort(gray_rank(codes))]
    assert set(np.bitwise_count(ordered[1:] ^ ordered[:-1]).tolist()) == {1}


def components(codes):
    return joined(len(codes), [np.nonzero(np.bitwise_count(codes[:, None] ^ codes) <= 2)])


def test_links_join_the_same_groups_over_many_runs(spark):
    codes = near_codes(random.Random(4))
    table = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "code long").repartition(5)
    place = {int(c): k for k, c in enumerate(codes.view(np.int64))}
    links = [(place[a], place[b]) for a, b in simhash.close_codes(table, 2, size=64).collect()]
    a, b = np.array(links).T
    assert np.array_equal(joined(len(codes), [(a, b)]), components(codes))
    assert len(links) < 2 * len(codes)


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_equals_comparing_all_documents(spark):
    draw = random.Random(7)
    words = [f"Wörd{k}" for k in range(50)] + [" ", "A\u0085b"]
    docs = [(k, " ".join(draw.choices(words, k=draw.randint(0, 80)))) for k in range(200)]
    for k in range(200, 400):  # made-up near copies: one word changed in a long text
        text = docs[k % 7 + 20][1].split(" ") * 5
        text[draw.randrange(len(text))] = "changed"
        docs.append((k, "\t".join(text)))
    docs += [(500, None), (501, ""), (502, " \n"), (503, docs[3][1]), (3, docs[3][1]), (None, docs[3][1]),
             (504, "one two " * 100_000), (505, "ONE two " * 100_000), (None, "nobody else has this")]
    rows = simhash.similar_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(6)).collect()

    codes = np.array([plain_fingerprint(text) for _, text in docs], np.uint64)
    top = components(codes)
    least = {}
    for (doc, _), root in zip(docs, top.tolist()):
        least[root] = min((d for d in (doc, least.get(root)) if d is not None), default=None)
    want = [(doc, f"{code:016x}", least[root]) for (doc, _), code, root in zip(docs, codes.tolist(), top.tolist())]
    assert sorted(map(repr, map(tuple, rows))) == sorted(map(repr, want))


def test_empty_table(spark):
    assert simhash.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
