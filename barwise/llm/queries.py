"""The operators of this package applied to whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm import (jaccard_join, languages, lexical_search, main_text, mixing, neighbours, packing, quality_rules,
                         repeats, simhash, token_ledger, tokens, transcripts, whitening)
from barwise.llm.text import count_words
from barwise.session import materialize, new_job_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.judge(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_lines", "n_stop_words")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all documents takes from each, by source weights."""
    sized = materialize(_table(spark, folder, "documents").select(
        "doc_id", "source", count_words("text").alias("size")), "sizes")
    return mixing.mix(sized).select("doc_id", "size", "source_size", "target", "taken")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    docs = _table(spark, folder, "documents")
    pieces = packing.document_pieces(docs, tokens.default_vocabulary()).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(pieces, packing.expected_pieces(docs))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, out of all."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors.where("vec_id % 20 = 0"), vectors)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return main_text.main_text(_table(spark, folder, "pages"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingle sets overlap by 90 % or more."""
    return jaccard_join.similar_documents(_table(spark, folder, "documents"), words=3, percent=90)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, with its probability and whether it is accepted."""
    return identified(_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")).select(
        "doc_id", "declared", "language", "probability", "accepted")


def identified(docs: DataFrame) -> DataFrame:
    """Language evidence of documents: the declared language, and their source as host."""
    return languages.identify(docs.withColumns({
        "declared": languages.declared_language("lang"), "host": F.col("source"),
        "suffix": languages.address_suffix("source")}))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, from a new ledger to
    which all documents are committed as one batch."""
    counts = token_ledger.count_tokens(_table(spark, folder, "documents"), tokens.default_vocabulary(), "byte_bpe_50k")
    ledger = new_job_folder(spark, "token-ledger")
    token_ledger.commit(token_ledger.changes(inserted=counts), ledger, "documents")
    return token_ledger.totals(spark, ledger)


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes found elsewhere."""
    return repeats.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def chat_turns(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as canonical turns with recovered speakers."""
    return transcripts.format_turns(_table(spark, folder, "conversations"))


def close_fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most 2 bits."""
    return simhash.similar_documents(_table(spark, folder, "documents"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents that match each benchmark item best."""
    return lexical_search.search(_table(spark, folder, "benchmark"), _table(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of every vector."""
    return whitening.whiten(_table(spark, folder, "embeddings"))
