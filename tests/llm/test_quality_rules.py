"""Counts of the quality rules against plain Python, and verdicts of clear cases."""

import re
from collections import Counter

from barwise.llm.quality_rules import judge


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    inside = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in lines
            lines.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside)


def test_counts(spark):
    texts = [None, "", " \n\t ", "a", "a b c", "a b c a b c", "x x x x", "one two\none two\n\n \none two ",
             "é\x85b c\x0b\x0cd \U0001f600 # <b>", "a b c d a b c e b c d", "word " * 3000,
             " ".join(f"w{k % 977}" for k in range(20000)), "\n".join(["same line here"] * 5)]
    rows = [(k, t, -1) for k, t in enumerate(texts)] + [(0, None, -1)]
    out = judge(spark.createDataFrame(rows, "doc_id long, text string, n_words long")).collect()
    assert len(out) == len(rows)
    for r in out:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(r.text)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_verdicts(spark):
    prose = " ".join(f"the word{k} of this{k * 7 % 91} and more{k}" for k in range(40))
    rows = [("prose", prose), ("short", "the end of it"), ("symbols", prose.replace(" ", "*** ")),
            ("capitals", prose.upper()), ("lines", "\n".join([prose, "menu item"] + ["menu item"] * 9))]
    out = judge(spark.createDataFrame(rows, "name string, text string")).collect()
    assert {r.name for r in out if r.kept} == {"prose"}


def test_empty_table(spark):
    assert judge(spark.createDataFrame([], "doc_id long, text string")).count() == 0
