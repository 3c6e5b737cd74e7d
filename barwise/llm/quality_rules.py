"""Quality rules: a table of thresholds compiled into one projection.

Each rule bounds a ratio of counts that the projection takes from the text itself,
so a document is judged where it is read, without a shuffle or user function.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.text import SPACE, let

SYMBOL = r"[#*$%&|<>]"

# Frequent function words of the supported languages, in the form they take inside
# a sentence: text in capitals has none.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "for", "with", "this",
    "der", "die", "das", "und", "ist", "nicht", "ein", "von", "zu", "mit",
    "le", "la", "les", "des", "et", "de", "un", "une", "que", "est", "dans",
    "el", "los", "las", "en", "y", "del", "al", "por", "con", "para", "una",
]


class Rule(NamedTuple):
    """Bounds on ``over`` / ``under``; a missing bound is open."""

    name: str
    over: str
    under: str | None
    least: float | None
    most: float | None


RULES = [
    Rule("words", "n_words", None, 50, None),
    Rule("letters per word", "word_chars", "n_words", 2, 15),
    Rule("symbols per word", "n_symbols", "n_words", None, 0.1),
    Rule("stop words", "n_stop_words", None, 2, None),
    Rule("repeated lines", "n_dup_lines", "n_lines", None, 0.5),
    Rule("repeated words", "n_repeat_words", "n_words", None, 0.5),
]


def verdict(rules: list[Rule]) -> Column:
    """True where every rule holds. Bounds are compared without dividing, so a
    document without words or lines has ratio 0 to any upper bound."""
    held = F.lit(True)
    for rule in rules:
        under = F.col(rule.under) if rule.under else F.lit(1)
        if rule.least is not None:
            held = held & (F.col(rule.over) >= rule.least * under)
        if rule.most is not None:
            held = held & (F.col(rule.over) <= rule.most * under)
    return held


def repeated_words(words: Column) -> Column:
    """Number of words inside three-word windows found at least twice.

    Sorted fingerprints tell which windows repeat. Most texts have none or a few, whose
    places a search in the short list finds; for more, windows are sorted with their
    places.
    """
    last = F.size(words) - 3

    def fingerprint(k: Column) -> Column:
        return F.xxhash64(words[k], words[k + 1], words[k + 2])

    def covered(starts: Column) -> Column:
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("stop"), F.lit(0).alias("total")),
            lambda seen, start: F.struct((start + 3).alias("stop"), (
                seen["total"] + F.least(F.lit(3), start + 3 - seen["stop"])).alias("total")),
            lambda seen: seen["total"])

    def sorted_starts(found: Column) -> Column:
        return F.filter(F.transform(found, lambda w, k: F.when(
            (F.get(found, k - 1)["window"] == w["window"]) | (F.get(found, k + 1)["window"] == w["window"]),
            w["start"])), lambda start: start.isNotNull())

    def count(windows: Column) -> Column:
        places = F.sequence(F.lit(0), last)
        often = let(F.sort_array(windows), lambda held: F.array_distinct(
            F.filter(held, lambda w, k: w == F.get(held, k - 1))))
        paired = F.transform(windows, lambda w, k: F.struct(w.alias("window"), k.alias("start")))
        return let(often, lambda few: F.when(F.size(few) == 0, 0).when(
            F.size(few) <= 64, covered(F.filter(places, lambda k: F.array_contains(few, windows[k])))).otherwise(
            covered(F.sort_array(let(F.sort_array(paired), sorted_starts)))))

    return F.when(last < 0, 0).otherwise(let(F.transform(F.sequence(F.lit(0), last), fingerprint), count))


def judge(docs: DataFrame, rules: list[Rule] = RULES, text: str = "text") -> DataFrame:
    """Add the counts of each document and its verdict to ``docs``.

    New columns: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words``, ``n_lines`` (lines with a word), ``n_stop_words`` (distinct
    ones), ``base_failed`` (under 50 words, or over half of them repeated) and
    ``kept`` (base and every rule hold). Columns of these names are replaced. A null
    text counts as empty and fails. Rows are judged alone: none is dropped, and
    repeated rows get equal results.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def counted(words: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"),
            repeated_words(words).alias("n_repeat_words"),
            F.size(F.array_intersect(words, F.array(*map(F.lit, STOP_WORDS)))).alias("n_stop_words"))

    counts = docs.withColumns({
        "_words": let(F.array_remove(F.split(content, SPACE + "+"), ""), counted),
        "_lines": let(lines, lambda found: F.struct(
            F.size(found).alias("n_lines"), (F.size(found) - F.size(F.array_distinct(found))).alias("n_dup_lines"))),
        "word_chars": F.length(content) - F.regexp_count(content, F.lit(SPACE)),
        "n_symbols": F.regexp_count(content, F.lit(SYMBOL)),
    }).withColumns({
        "n_words": F.col("_words.n_words"),
        "n_repeat_words": F.col("_words.n_repeat_words"),
        "n_stop_words": F.col("_words.n_stop_words"),
        "n_lines": F.col("_lines.n_lines"),
        "n_dup_lines": F.col("_lines.n_dup_lines"),
    }).drop("_words", "_lines")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stop_words"]
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (counts.withColumns({name: F.col(name).cast("long") for name in names})
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & verdict(rules)))
