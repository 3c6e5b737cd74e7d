"""Token totals by source, language and tokenizer version, kept up to date by deltas.

A batch of changes is summed to one signed row for each group and stored under the
batch's name. Totals are the sum over batches, so inserts, deletes and revised counts
never need the documents that came before.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm import tokens

GROUP = ["source", "lang", "tokenizer"]
SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long"
_COUNTS = "doc_id long, source string, lang string, tokenizer string, tokens long"


def count_tokens(docs: DataFrame, vocabulary: str, version: str) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokenizer`` (``version``) and ``tokens`` of
    every row of ``docs``; other columns are ignored. A null text has no tokens."""
    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            counts = [len(tokens.token_ids(vocabulary, text.as_py())) for text in part.column(3)]
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:3], pa.array([version] * part.num_rows, pa.string()), pa.array(counts, pa.int64())],
                names=["doc_id", "source", "lang", "tokenizer", "tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("lang").cast("string"),
                       F.col("text").cast("string")).mapInArrow(count, _COUNTS)


def changes(inserted: DataFrame | None = None, deleted: DataFrame | None = None,
            revised: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Signed sums of a batch: counts (as ``count_tokens`` gives) that arrive, that go,
    and pairs of old and new counts of documents that were revised. Null groups are
    groups of their own; groups that come to nothing stay out."""
    signed = [(inserted, 1), (deleted, -1), *zip(revised or (), (-1, 1), strict=False)]
    rows = [counts.select(*GROUP, F.lit(sign).cast("long").alias("sign"), "tokens")
            for counts, sign in signed if counts is not None]
    everything = rows[0]
    for more in rows[1:]:
        everything = everything.union(more)
    return everything.groupBy(*GROUP).agg(
        F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.coalesce("tokens", F.lit(0))).alias("tokens")).where(
        "documents != 0 or tokens != 0")


def commit(delta: DataFrame, ledger: str, batch: str) -> bool:
    """Store a batch under its name, once: False, and nothing written, if the ledger
    has it. A batch is one file that appears whole or not at all, so a run that was
    cut short is simply repeated."""
    spark = delta.sparkSession
    folder = f"{ledger.rstrip('/')}/batch={batch}"
    files = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/part-*")
    if files.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(files):
        return False
    delta.coalesce(1).write.mode("append").parquet(folder)
    return True


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """Documents and tokens of each group over all batches of the ledger."""
    return spark.read.schema(SCHEMA).parquet(f"{ledger.rstrip('/')}/batch=*").groupBy(*GROUP).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0 or tokens != 0")
