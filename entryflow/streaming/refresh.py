"""Fold newly indexed rows into a stored snapshot without rewriting it.

The snapshot is a merge-on-read table (see ``streaming.tables``). A refresh
finds the entries whose state is new and appends only these, as one more
epoch; files stored before are not touched. Readers see the refresh whole or
not at all. Once many refreshes have gathered, ``tables.compact`` folds them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entryflow.operators.snapshot import latest_rows
from entryflow.schema import ENTRY_KEY, VERSION_COLUMN
from entryflow.sinks import fs
from entryflow.streaming.tables import live_folders, read_state, write_epoch


@dataclass(frozen=True)
class Refresh:
    """Entries of the snapshot before and after, and what the refresh wrote."""

    entries_before: int
    inserted: int
    updated: int
    entries_after: int
    entries_written: int


def read_refreshed(spark: SparkSession, table: str, schema) -> DataFrame:
    """The snapshot as of its last refresh."""
    return read_state(spark, table, ENTRY_KEY, VERSION_COLUMN, schema)


def refresh_snapshot(spark: SparkSession, table: str, arriving: DataFrame) -> Refresh:
    """Update the snapshot in ``table`` with index rows, in any order and also repeated.

    A row replaces the stored state of its entry only if it was indexed later.
    The first refresh of a table writes the whole snapshot; rows that change
    nothing write nothing. Only keys and times of the stored entries are read.
    """
    base, epochs = live_folders(spark, table)
    stored = read_refreshed(spark, table, arriving.schema).select(ENTRY_KEY, F.col(VERSION_COLUMN).alias("__stored"))
    before = stored.count()
    news = latest_rows(arriving).join(stored, ENTRY_KEY, "left").where(F.col("__stored").isNull() | (F.col(VERSION_COLUMN) > F.col("__stored")))
    number = 1 + max([int(path.rstrip("/").rsplit("=", 1)[-1]) for path in [base or "=-1", *(path for _, path in epochs)]])
    write_epoch(news.withColumn("__new", F.col("__stored").isNull()).drop("__stored"), table, number)
    written = spark.read.parquet(f"{table}/epoch={number}").groupBy("__new").count().collect()
    changed = {row["__new"]: row["count"] for row in written}
    inserted, updated = changed.get(True, 0), changed.get(False, 0)
    if not written:
        fs.delete_own(spark, f"{table}/epoch={number}")
    return Refresh(before, inserted, updated, before + inserted, inserted + updated)
