"""The Jaccard join against a comparison of all pairs."""

import random

import numpy as np
import pytest

from barwise.llm import jaccard_join

SCHEMA = "doc_id long, text string, component_id string"


def all_pairs(rows, words, percent):
    """Smallest doc_id that links reach, by comparing every pair."""
    sets = {}
    for doc_id, text, _ in rows:
        tokens = (text or "").encode().lower().split()
        width = min(words, len(tokens))
        sets[doc_id] = {tuple(tokens[k:k + width]) for k in range(len(tokens) - width + 1)} if tokens else set()
    label = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if label[b] < label[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    label[a], changed = label[b], True
    return {d: (len(s), label[d]) for d, s in sets.items()}


def edited(rng, words, edits):
    out = list(words)
    for _ in range(edits):
        out[rng.randrange(len(out))] = f"new{rng.randrange(10**6)}"
    return " ".join(out)


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_matches_a_comparison_of_all_pairs(spark, words, percent, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 1500)
    rng = random.Random(words)
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n ", "x"), (4, "one", "x"), (5, "ONE", "x"), (6, "one two", "x"),
            (7, "é\x85è one", None), (8, "É\x85è one", None)]
    for length in (4, 9, 15, 30, 45, 80, 200, 700):
        base = [f"w{rng.randrange(5000)}" for _ in range(length)]
        rows += [(len(rows) + 1, edited(rng, base, rng.randrange(1 + length // 12)), "x") for _ in range(14)]
    got = jaccard_join.similar_documents(spark.createDataFrame(rows, SCHEMA), words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == all_pairs(rows, words, percent)
    assert len(got) == len(rows)


def test_repeated_rows_and_rows_without_id(spark):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(9, text, "x"), (9, text, "x"), (None, text, "x"), (None, "alone here", "x"), (None, None, "x"), (12, text + " end", "x")]
    got = jaccard_join.similar_documents(spark.createDataFrame(rows, SCHEMA), 3, 90).collect()
    assert sorted(map(str, got)) == sorted(map(str, [
        r for r in got if r.component_id == (9 if r.n_shingles > 50 else None)]))
    assert len(got) == 6


def test_many_rows_without_id(spark):
    texts = [" ".join(f"w{k}-{j}" for j in range(20)) for k in range(50)]
    rows = [(None, texts[k % 50], "x") for k in range(20_000)] + [(3, texts[7], "x")]
    got = jaccard_join.similar_documents(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert len(got) == len(rows)
    assert (got.component_id == 3).sum() == 401


def test_linked_sets_have_near_sketches():
    rng = np.random.default_rng(8)
    for percent in (80, 90):
        for size in (5, 30, 400):
            base = rng.integers(0, 2**63, size, dtype=np.uint64)
            sets = [np.unique(np.concatenate([base[k:], rng.integers(0, 2**63, k, dtype=np.uint64)]))
                    for k in range(0, size // 4, max(1, size // 40))]
            cells = np.array([np.frombuffer(jaccard_join.sketches(s, percent)[0], np.uint64) for s in sets])
            near = {(a, b) for i, j in jaccard_join.near_sketches(cells, np.array([size] * len(sets)), percent)
                    for a, b in zip(i.tolist(), j.tolist())}
            linked = {(a, b) for b in range(len(sets)) for a in range(b)
                      if 100 * len(np.intersect1d(sets[a], sets[b])) >= percent * len(np.union1d(sets[a], sets[b]))}
            assert linked <= near and (size < 400 or len(near) < len(sets) * (len(sets) - 1) / 2)


def test_empty_table(spark):
    assert jaccard_join.similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shared_counts_of_rare_and_frequent_shingles():
    rng = np.random.default_rng(3)
    sets = [np.unique(np.concatenate([rng.integers(0, 9, 5), rng.integers(0, 900, 60)]).astype(np.uint64)) for _ in range(90)]
    counts = np.concatenate([rows for _, rows in jaccard_join.shared_counts(sets)])
    for a in range(90):
        for b in range(a):
            assert counts[a, b] == counts[b, a] == len(np.intersect1d(sets[a], sets[b]))


def test_nodes_of_one_signature_stay_connected_when_packed():
    nodes, found = np.array([5, 7, 9, 7, 11]), np.array([1, 1, 1, 2, 2], np.uint64)
    rows = [jaccard_join.packed(nodes[k], found[k], 1) for k in (slice(0, 3), slice(3, 5))]
    links = jaccard_join.meet(jaccard_join.pa.Table.from_batches(rows)).to_pylist()
    assert {(link["a"], link["b"]) for link in links} == {(7, 5), (9, 5), (11, 7)}


def test_signatures_are_shared_within_the_allowed_difference():
    rng = random.Random(5)
    import numpy as np
    for percent in (80, 90):
        for size in (1, 2, 5, 9, 10, 17, 40, 130, 900):
            a = np.unique(np.array([rng.getrandbits(64) for _ in range(size)], np.uint64))
            drop = size * (100 - percent) // 100
            b = a[np.array(sorted(rng.sample(range(size), size - drop)))]
            own, other = (set(np.concatenate(jaccard_join.signatures(s, percent)).tolist()) for s in (a, b))
            assert own & other, (size, percent)


def test_sketches_of_a_large_family_go_to_few_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 1000)
    sent = []
    dealt = jaccard_join.dealt
    monkeypatch.setattr(jaccard_join, "dealt", lambda *a: sent.append(dealt(*a)) or sent[-1])
    members = spark.range(900).selectExpr("id AS node", "10L AS n_shingles", "array(0L) AS bands", "array(unhex(repeat('00', 16))) AS sketches")
    families = spark.range(900).selectExpr("id AS node", "0L AS component")
    links = jaccard_join.close_in_families(members, families, 1, 80)
    assert links.select("a").distinct().count() == 899
    # 130 blocks of the weight BLOCK would send each sketch 129 times.
    assert sent[0].count() <= 900 * 12
