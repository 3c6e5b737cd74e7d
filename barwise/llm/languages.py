"""Language identification by fusing the evidence on a document.

Four kinds of evidence meet in one posterior: how likely the text's letters are in each
language, which language the document declares, what its address suffix suggests, and
what its host mostly holds. The last two are priors learnt by grouped aggregation and
smoothed from the top down: a host with few documents leans on its suffix, a rare suffix
on the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.session import materialize

FEATURES = 1 << 14
# Letter statistics of a language are fitted on about this many documents that declare it.
FIT_DOCUMENTS = 20000
# Neighbouring letter groups overlap, so each counts as so much independent evidence.
TEXT_WEIGHT = 0.2
DECLARED_RIGHT = 0.9
SMOOTHING = 20.0
LEAST_PROBABILITY = 0.5


def letter_groups(text: str | None) -> np.ndarray:
    """Small hash of each group of three neighbouring bytes."""
    data = np.frombuffer((text or "").lower().encode(), np.uint8).astype(np.uint32)
    groups = data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77) + data[2:] * np.uint32(0xC2B2AE3D)
    return groups >> np.uint32(32 - 14)


def declared_language(tag: str | Column) -> Column:
    """The language of a tag such as ``de-AT``, or null."""
    found = F.lower(F.regexp_extract(tag, r"^\s*([A-Za-z]{2,3})(?:[-_].*)?\s*$", 1))
    return F.when(found != "", found)


def address_suffix(host: str | Column) -> Column:
    """The last label of a host name, or null for a name without dots."""
    found = F.lower(F.regexp_extract(host, r"\.([A-Za-z]{2,})\.?(?::\d+)?$", 1))
    return F.when(found != "", found)


def fit_letters(docs: DataFrame, key: str = "doc_id", fit_documents: int = FIT_DOCUMENTS) -> tuple[list[str], np.ndarray]:
    """Languages and the log probability of each letter group in each, for every
    language that a row of ``docs`` has as ``declared``. A language is learnt from about
    ``fit_documents`` of its rows, or all if it has fewer. Only these statistics, of
    fixed size for each language, come to the driver."""
    known = docs.where(F.col("declared").isNotNull())
    sizes = materialize(known.groupBy("declared").agg(F.count("*").alias("_rows")), "languages")
    # The text takes part in the draw, so that rows without a key are drawn one by one.
    draw = F.pmod(F.xxhash64(key, "text"), F.lit(1 << 40)) / float(1 << 40)
    sample = known.join(F.broadcast(sizes), "declared").where(draw * F.col("_rows") < fit_documents)

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for part in parts:
            for language, text in zip(part.column(0), part.column(1), strict=True):
                counts = np.bincount(letter_groups(text.as_py()), minlength=FEATURES)
                totals[language.as_py()] = totals.get(language.as_py(), 0) + counts
        for language, counts in totals.items():
            feature = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(feature), pa.string()), pa.array(feature), pa.array(counts[feature])],
                names=["declared", "feature", "n"])

    counted = sample.select("declared", "text").mapInArrow(count, "declared string, feature long, n long")
    table = counted.groupBy("declared", "feature").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(r.declared for r in sizes.collect())
    counts = np.full((FEATURES, len(languages)), 0.5)
    np.add.at(counts, (table["feature"].to_numpy(int), table["declared"].map(languages.index).to_numpy(int)), table["n"])
    return languages, np.log(counts / counts.sum(axis=0)).astype(np.float32)


def identify(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add ``language``, ``probability`` and ``accepted`` to ``docs``.

    ``docs`` has the column ``key``, ``text``, ``declared`` (language code), ``host``
    and ``suffix``; others stay, and columns of the new names are replaced. Missing
    evidence of any kind is left out of the sum. A document is accepted when it has
    text that is likelier in its language than as letters drawn at random, and the
    language has a probability of at least ``LEAST_PROBABILITY``. All rows stay;
    repeated rows get equal results. Without any declared language nothing can be
    learnt, and every document is rejected with a null language.
    """
    docs = docs.drop("language", "probability", "accepted")
    languages, letters = fit_letters(docs, key)
    if not languages:
        return docs.withColumns({"language": F.lit(None).cast("string"), "probability": F.lit(0.0), "accepted": F.lit(False)})

    @F.arrow_udf("array<double>")
    def text_scores(texts: pa.Array) -> pa.Array:
        """Log likelihood in each language, then that of random letters."""
        out = []
        for text in texts:
            groups = letter_groups(text.as_py())
            if len(groups) < FEATURES:
                fit = letters[groups].sum(axis=0, dtype=np.float64)
            else:
                fit = np.bincount(groups, minlength=FEATURES) @ letters
            out.append([*fit.tolist(), len(groups) * -float(np.log(FEATURES))])
        return pa.array(out, pa.list_(pa.float64()))

    places = range(len(languages))
    declared = [F.when(F.col("declared").isNotNull(), F.when(F.col("declared") == own, float(np.log(DECLARED_RIGHT)))
                       .otherwise(float(np.log((1 - DECLARED_RIGHT) / max(1, len(languages) - 1))))).otherwise(0.0)
                for own in languages]
    scored = docs.withColumn("_text", text_scores("text"))
    own = F.array(*[F.col("_text")[k] * TEXT_WEIGHT + declared[k] for k in places])
    votes = scored.select("host", "suffix", own.alias("own")).select(
        "host", "suffix", (F.array_position("own", F.array_max("own")) - 1).alias("best"))
    tallies = materialize(votes.groupBy("host", "suffix").agg(
        *[F.count(F.when(F.col("best") == k, 1)).cast("double").alias(f"n{k}") for k in places], F.count("best").alias("n")), "tallies")

    def shares(table: DataFrame, above: list[Column]) -> list[Column]:
        return [(F.col(f"n{k}") + SMOOTHING * above[k]) / (F.col("n") + SMOOTHING) for k in places]

    def summed(table: DataFrame, *group: str) -> DataFrame:
        return table.groupBy(*group).agg(*[F.sum(f"n{k}").alias(f"n{k}") for k in places], F.sum("n").alias("n"))

    corpus = summed(tallies).first()
    everywhere = [F.lit((corpus[k] + 1) / (corpus["n"] + len(languages))) for k in places] if corpus[0] is not None else [F.lit(1.0)] * len(languages)
    by_suffix = summed(tallies, "suffix")
    suffix_prior = materialize(by_suffix.select(F.col("suffix").alias("_s"), F.array(*shares(by_suffix, everywhere)).alias("_above")), "suffixes")
    by_host = tallies.join(suffix_prior, F.col("suffix").eqNullSafe(F.col("_s")))
    host_prior = materialize(by_host.select(
        F.col("host").alias("_h"), F.col("suffix").alias("_s"),
        F.array(*shares(by_host, [F.col("_above")[k] for k in places])).alias("_prior")), "hosts")

    joined = scored.join(host_prior, F.col("host").eqNullSafe(F.col("_h")) & F.col("suffix").eqNullSafe(F.col("_s")))
    fused = joined.withColumn("_own", F.array(*[
        F.col("_text")[k] * TEXT_WEIGHT + declared[k] + F.log(F.col("_prior")[k]) for k in places]))
    top = F.array_max("_own")
    place = F.array_position("_own", top).cast("int")
    readable = F.element_at("_text", place) > F.element_at("_text", -1)
    return fused.withColumn(
        "language", F.element_at(F.array(*map(F.lit, languages)), place)).withColumn(
        "probability", 1 / F.aggregate("_own", F.lit(0.0), lambda total, x: total + F.exp(x - top))).withColumn(
        "accepted", readable & (F.col("probability") >= LEAST_PROBABILITY)).drop("_text", "_own", "_h", "_s", "_prior")
