"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is a number of equal blocks of words. Blocks are seats: sources win them by
their targets, then a source's shards win the source's seats by their sizes. A shard
lays its documents end to end in a seeded order, takes the whole line as often as its
seats allow, and fills the rest with one run of blocks from a seeded start. So sizes
are met to the block, at most two documents of a shard are cut, and no step needs more
of a source in one place than a shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_WORDS = 32
SHARD_DOCUMENTS = 4096
MOST_COPIES = 3


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3),
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to ``sizes`` (one row per ``source`` with its ``source_size``).

    Sources in code-point order, null last, weigh ``weights`` in turn and share the
    sum of all sizes. A target stops at ``most_copies`` times its source's size; what
    is over goes to the others by weight. With sources in order of size per weight,
    the capped ones come first, so one running sum finds the level of the rest.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    number = (F.row_number().over(order) - 1) % len(weights)
    limit = most_copies * F.col("source_size")
    weighed = sizes.withColumn("_weight", F.array(*map(F.lit, weights))[number]).withColumn("_limit", limit)
    by_limit = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    before, everyone = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = ((F.sum("source_size").over(everyone) - F.coalesce(F.sum("_limit").over(before), F.lit(0)))
             / (F.sum("_weight").over(everyone) - F.coalesce(F.sum("_weight").over(before), F.lit(0))))
    levels = weighed.withColumn("_level", level)
    fits = F.when(F.col("_level") * F.col("_weight") <= F.col("_limit"), F.struct(
        (F.col("_limit") / F.col("_weight")).alias("at"), F.col("_level").alias("level")))
    share = F.min(fits).over(everyone)["level"] * F.col("_weight")
    return levels.withColumn("target", F.least(F.col("_limit").cast("double"), share)).drop(
        "_weight", "_limit", "_level")


def apportion(parties: DataFrame, group: list[str], party: str, votes: str, seats: str) -> DataFrame:
    """Add ``won``: the seats each ``party`` of a group gets of the group's ``seats``.

    Seats go to the highest quotients votes / (2 k + 1). A party's seats differ from
    its exact share by less than half the number of parties, so only quotients of
    that range are listed and ranked: four a party on average, however many the
    seats. Ties go to the smaller party name. Parties without votes win nothing.
    """
    whole = Window.partitionBy(*group)
    votes_all = F.sum(votes).over(whole)
    count = F.count(F.when(F.col(votes) > 0, 1)).over(whole)
    share = F.when(F.col(votes) > 0, F.col(votes) / votes_all).otherwise(0.0)
    floor = F.greatest(F.lit(0), F.floor(share * (F.col(seats) - count / 2) - 0.5)).cast("long")
    ceiling = F.floor(share * (F.col(seats) + count / 2) + 1.5).cast("long")
    ranged = parties.withColumn("_sure", F.when(F.col(votes) > 0, floor).otherwise(0)).withColumn(
        "_left", F.col(seats) - F.sum("_sure").over(whole)).withColumn("_most", ceiling)
    quotients = ranged.where(F.col(votes) > 0).withColumn(
        "_seat", F.explode(F.sequence("_sure", F.greatest("_sure", "_most"))))
    best = Window.partitionBy(*group).orderBy(
        F.desc(F.col(votes) / (2 * F.col("_seat") + 1)), F.col(party).asc_nulls_last(), "_seat")
    more = (quotients.withColumn("_rank", F.row_number().over(best)).where("_rank <= _left")
            .groupBy(*group, party).agg(F.count("*").alias("_more")))
    same = [F.col(f"p.{name}").eqNullSafe(F.col(f"m.{name}")) for name in [*group, party]]
    kept = [F.col(f"p.{name}") for name in parties.columns]
    return ranged.alias("p").join(more.alias("m"), same, "left").select(
        *kept, (F.col("_sure") + F.coalesce("_more", F.lit(0))).alias("won"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), seed: int = 17) -> DataFrame:
    """Add to ``docs`` (with ``doc_id``, ``source`` and ``size``, a number of words)
    what the mix takes of each document.

    New columns: ``source_size``, ``target`` (of the source), ``copies`` (whole
    passes over the document), ``parts`` (up to two further stretches of its words,
    as ``start`` and ``stop``) and ``taken`` (words in all, at most ``MOST_COPIES``
    times the size). Columns of these names are replaced. All rows stay. A null size
    counts as 0. Rows without a source form one. The same rows give the same mix for
    a ``seed``; repeated rows are documents of their own. ``docs`` is read three times.
    """
    docs = docs.drop("source_size", "target", "copies", "parts", "taken").withColumn(
        "size", F.coalesce("size", F.lit(0)).cast("long"))
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_documents"))
    targets = source_targets(sizes, weights).withColumn(
        "_seats", F.round(F.sum("source_size").over(Window.partitionBy()) / BLOCK_WORDS).cast("long"))
    sources = apportion(targets, [], "source", "target", "_seats").select(
        F.col("source").alias("_source"), "source_size", "target", F.col("won").alias("_source_seats"),
        F.ceil(F.col("_documents") / SHARD_DOCUMENTS).alias("_shards"))

    draw = F.xxhash64(F.lit(seed), "doc_id", "size")
    dealt = docs.join(sources, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "_shard", F.pmod(draw, "_shards"))
    shards = dealt.groupBy("_source", "_shard", "_source_seats").agg(F.sum("size").alias("_length"))
    seats = apportion(shards, ["_source"], "_shard", "_length", "_source_seats").select(
        F.col("_source").alias("_s"), F.col("_shard").alias("_k"), "_length",
        F.least(F.col("won") * BLOCK_WORDS, MOST_COPIES * F.col("_length")).alias("_words"))

    line = Window.partitionBy("source", "_shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id", "size"), "doc_id", "size")
    laid = dealt.withColumn("_end", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    placed = laid.join(seats, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_shard") == F.col("_k")))
    copies = F.when(F.col("_length") > 0, F.floor(F.col("_words") / F.col("_length"))).otherwise(0)
    blocks = F.greatest(F.lit(1), F.ceil(F.col("_length") / BLOCK_WORDS))
    start = F.pmod(F.xxhash64(F.lit(seed), "source", "_shard"), blocks) * BLOCK_WORDS
    cut = placed.withColumn("copies", copies.cast("long")).withColumn("_start", start).withColumn(
        "_run", F.col("_words") - F.col("copies") * F.col("_length"))

    def part(shift: Column) -> Column:
        begin = F.col("_end") - F.col("size")
        return F.struct(
            F.greatest(F.lit(0), F.col("_start") - shift - begin).alias("start"),
            F.least(F.col("size"), F.col("_start") - shift + F.col("_run") - begin).alias("stop"))

    parts = F.filter(F.array(part(F.lit(0)), part(F.col("_length"))), lambda p: p["start"] < p["stop"])
    taken = F.aggregate("parts", F.col("copies") * F.col("size"), lambda sum_, p: sum_ + p["stop"] - p["start"])
    kept = [name for name in docs.columns]
    return cut.withColumn("parts", parts).withColumn("taken", taken).select(
        *kept, "source_size", "target", "copies", "parts", "taken")


def taken_texts(mixed: DataFrame) -> DataFrame:
    """One row for each text of the mix: ``text`` as often as ``copies`` says, and
    each of ``parts`` as a text of its own, cut before words. Documents of which
    nothing is taken go; the columns of ``mix`` stay."""
    words = F.split("text", r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    lead = F.when(F.col("text").rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    cut = F.transform("parts", lambda p: F.when(
        p["stop"] - p["start"] >= F.col("size"), F.col("text")).otherwise(F.array_join(
            F.slice(words, (p["start"] + lead + 1).cast("int"), (p["stop"] - p["start"]).cast("int")), "")))
    whole = F.when(F.col("size") > 0, F.array_repeat("text", F.col("copies").cast("int"))).otherwise(F.array())
    return mixed.withColumn("text", F.explode(F.concat(whole, cut)))
