"""Tables that are checked before they replace the ones readers see.

A build writes each table to a folder of its own below ``place``. Only after its keys were
checked is the folder entered in the list of published tables, in one small write, and
readers take the newest entry. So a failed check or a stopped build leaves the old
table in place, and no row of an earlier build is mixed into a new one. Folders of earlier
builds stay until their owner removes them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.plans.storage import read_if_exists

_ENTRIES = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("folder", T.StringType()),
                         T.StructField("at", T.LongType())])


class Built(NamedTuple):
    """A stored build of one table."""

    rows: DataFrame
    table_name: str
    row_count: int
    repeated_keys: int | None
    published: bool


def publish(df: DataFrame, place: str, name: str, keys: Sequence[str] | None) -> Built:
    """Store ``df`` and publish it as table ``name`` of ``place`` unless rows share
    ``keys`` (None: the table has no key)."""
    spark, place = df.sparkSession, place.rstrip("/")
    folder = f"{place}/{name}/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    rows = spark.read.schema(df.schema).parquet(folder)
    repeated = rows.groupBy(*keys).count().where("count > 1").count() if keys else None
    if not repeated:
        entry = spark.createDataFrame([(name, folder, time.time_ns())], _ENTRIES)
        entry.coalesce(1).write.mode("append").parquet(f"{place}/published")
    return Built(rows, name, rows.count(), repeated, not repeated)


def open_table(spark: SparkSession, place: str, name: str) -> DataFrame | None:
    """The published table ``name`` of ``place``, None if there is none."""
    entries = read_if_exists(spark, f"{place.rstrip('/')}/published", _ENTRIES)
    newest = entries and entries.where(F.col("table_name") == name).agg(F.max_by("folder", "at")).first()[0]
    return spark.read.parquet(newest) if newest else None
