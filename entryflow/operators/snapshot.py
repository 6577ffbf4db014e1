"""Reduce the index change log to one row per entry.

The index holds one row per indexing of an entry; the current state of an
entry is its row with the greatest ``last_processing_time``. Rows equal in key
and version are exact copies, so any of them may represent the group.

The reduction is a hash aggregation with ``max_by``: Spark combines map-side
before the shuffle, so a key (or a group of copies) holding a large share of
the rows is collapsed inside each input task instead of landing whole on one
reducer, which a ``row_number`` window would do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entryflow.functions.paths import quote_name
from entryflow.schema import ENTRY_KEY, VERSION_COLUMN

_ROW = "__latest"

# Keys that occur more than once are marked by hash, in this many parts of so many bits: 16 MB for any table.
_MARK_PARTS, _MARK_BITS = 4096, 32768


def latest_rows(
    df: DataFrame, key: str = ENTRY_KEY, version: str = VERSION_COLUMN
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Column names, order, types and values are unchanged. The result depends
    only on the set of rows, not on their order or file layout.
    """
    others = [c for c in df.columns if c != key]
    if version not in others:
        raise ValueError(f"version column {version!r} is not in the input")
    packed = F.struct(*[F.col(quote_name(c)) for c in others])
    reduced = df.groupBy(F.col(quote_name(key)).alias(key)).agg(
        F.max_by(packed, F.col(quote_name(version))).alias(_ROW)
    )
    return reduced.select(
        *[
            F.col(quote_name(key)) if c == key else F.col(_ROW).getField(c).alias(c)
            for c in df.columns
        ]
    )


def latest_rows_in_place(df: DataFrame, key: str = ENTRY_KEY, version: str = VERSION_COLUMN) -> DataFrame:
    """The same rows as ``latest_rows``, for input in which most keys occur once: these rows are not shuffled.

    Keys are counted first, and those that repeat set a bit by their hash. Rows
    whose bit is not set are the only ones of their key and stay where they
    are; the others are reduced. ``df`` is read three times.
    """
    hashed = F.xxhash64(F.col(quote_name(key)))
    part = F.pmod(hashed, F.lit(_MARK_PARTS)).cast("int")
    place = F.pmod(F.shiftright(hashed, 12), F.lit(_MARK_BITS)).cast("int")
    repeated = df.groupBy(F.col(quote_name(key)).alias(key)).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1")
    marks = repeated.select(part.alias("__part"), place.cast("long").alias("__place")).groupBy("__part").agg(
        F.bitmap_construct_agg("__place").alias("__marks")
    )
    eight = F.conv(F.hex(F.substring("__marks", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_marked = F.coalesce(F.getbit(eight, place % 8) == 1, F.lit(False))
    looked_up = df.withColumn("__part", part).join(F.broadcast(marks), "__part", "left").withColumn("__marked", is_marked)
    columns = [F.col(quote_name(c)) for c in df.columns]
    alone, several = (looked_up.where(c).select(*columns) for c in (~F.col("__marked"), F.col("__marked")))
    return alone.union(latest_rows(several, key, version))


def current_entries(index: DataFrame) -> DataFrame:
    """The current state of every entry: its latest indexed row."""
    return latest_rows(index)


def as_of_filter(t: str | Column) -> Column:
    value = F.lit(t).cast("timestamp") if isinstance(t, str) else t
    return F.col(VERSION_COLUMN) <= value


def entries_as_of(index: DataFrame, t: str | Column) -> DataFrame:
    """The state of every entry as the index held it at time ``t`` (UTC).

    Only rows indexed at or before ``t`` take part, so the filter is pushed
    into the scan; entries first indexed after ``t`` are absent.
    """
    return latest_rows(index.where(as_of_filter(t)))


def write_snapshot(entries: DataFrame, path: str) -> str:
    """Write a snapshot table that later exports read; never overwrites."""
    entries.write.mode("errorifexists").parquet(path)
    return path


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def shared_snapshot(spark: SparkSession, index_path: str, index: DataFrame) -> DataFrame:
    """The current-entries table of one version of the index, written once.

    The table lives in the shared folder under a name derived from the index
    files (names, sizes, modification times), so every job over the same
    index reads the same snapshot and a changed index gets a new one. It is
    written to a staging folder and renamed into place, so a reader never
    sees a partial table; if another job wins the race, its table is used.
    """
    import uuid

    from entryflow.session import shared_dir
    from entryflow.sinks import fs

    target = f"{shared_dir(spark)}/snapshots/current-{fs.fingerprint(spark, index_path)}"
    if not fs.exists(spark, f"{target}/_SUCCESS"):
        staging = f"{target}.staging-{uuid.uuid4().hex[:12]}"
        current_entries(index).write.mode("errorifexists").parquet(staging)
        try:
            fs.rename(spark, staging, target)
        except FileExistsError:
            fs.delete_own(spark, staging)
    return read_snapshot(spark, target)


def changes_between(index: DataFrame, predicate: Column, t1: str, t2: str) -> DataFrame:
    """Entries that entered, changed in or left a selection between two times.

    For each entry, its state as of ``t1`` and as of ``t2`` (latest row at or
    before each time) is judged by ``predicate``. ``entered``: selected at
    ``t2`` but not at ``t1``; ``changed``: selected at both with a newer row
    at ``t2``; ``left``: selected at ``t1`` but not at ``t2``. Only the key,
    the version and one flag are shuffled, in a single aggregation.
    """
    v = F.col(VERSION_COLUMN)
    at1, at2 = v <= F.lit(t1).cast("timestamp"), v <= F.lit(t2).cast("timestamp")
    narrow = index.select(
        F.col(ENTRY_KEY).alias(ENTRY_KEY), v.alias("__v"), F.coalesce(predicate, F.lit(False)).alias("__m"),
        at1.alias("__a1"), at2.alias("__a2"),
    )
    per_entry = narrow.groupBy(ENTRY_KEY).agg(
        F.max_by(F.when(F.col("__a1"), F.col("__m")), F.when(F.col("__a1"), F.col("__v"))).alias("m1"),
        F.max(F.when(F.col("__a1"), F.col("__v"))).alias("v1"),
        F.max_by(F.when(F.col("__a2"), F.col("__m")), F.when(F.col("__a2"), F.col("__v"))).alias("m2"),
        F.max(F.when(F.col("__a2"), F.col("__v"))).alias("v2"),
    )
    m1, m2 = F.coalesce(F.col("m1"), F.lit(False)), F.coalesce(F.col("m2"), F.lit(False))
    change = (
        F.when(m2 & ~m1, "entered")
        .when(m2 & m1 & (F.col("v2") > F.col("v1")), "changed")
        .when(m1 & ~m2, "left")
    )
    return per_entry.select(ENTRY_KEY, change.alias("change"), F.col("v2").alias(VERSION_COLUMN)).where(
        F.col("change").isNotNull()
    )
