"""Deterministic paging, capping and counting of an export's matches.

Matches are ordered by the entry key in binary order. Instead of the search
loop's one-page-at-a-time cursor walk, the whole result is ranked once with a
distributed global rank:

1. range-partition and sort the matches by key (``orderBy``);
2. checkpoint that result to the shared folder, which fixes the sampled range
   bounds and cuts the lineage so a lost executor does not re-sample;
3. count rows per partition (one small row per partition reaches the driver)
   and turn the counts into partition offsets;
4. rank = offset of the partition + position inside it + 1.

No step puts all rows in one partition, unlike ``row_number()`` over a global
window, and every page, cap and cursor is then a plain range filter on the
rank.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entryflow.functions.paths import quote_name
from entryflow.operators.snapshot import latest_rows
from entryflow.schema import ENTRY_KEY, VERSION_COLUMN
from entryflow.session import ensure_checkpoint_dir

DEFAULT_PAGE_SIZE = 1000
DEFAULT_MAX_ENTRIES = 100_000

# Ranges counted for each wanted part; a boundary is off by half a range at most.
RANGES_PER_PART = 4
LEAST_RANGES = 200

_PID = "__pid"
_MID = "__mid"


def check_positive(name: str, value: int | None, allow_none: bool = False) -> None:
    if value is None and allow_none:
        return
    if value is None or isinstance(value, bool) or int(value) != value or value <= 0:
        raise ValueError(f"{name} must be a positive integer, got {value!r}")


@dataclass
class RankedMatches:
    """Matches with a 1-based ``rank`` column in key order, and their count."""

    df: DataFrame
    total: int
    key: str = ENTRY_KEY

    def capped(self, max_entries: int | None) -> DataFrame:
        check_positive("max_entries", max_entries, allow_none=True)
        if max_entries is None:
            return self.df
        return self.df.where(F.col("rank") <= F.lit(max_entries))

    def exported(self, max_entries: int | None) -> int:
        return self.total if max_entries is None else min(self.total, max_entries)


def latest_matching(
    index: DataFrame,
    predicate: Column,
    columns: list[Column] | None = None,
    key: str = ENTRY_KEY,
    version: str = VERSION_COLUMN,
) -> DataFrame:
    """Entries whose latest row meets ``predicate``, with ``columns`` of that row.

    The predicate is evaluated on every row before the shuffle, and only rows
    that meet it bring their output columns along; of the others just the key
    and version move. Filtering first would be wrong: an entry whose newest
    row stopped matching must not fall back to an older one.
    """
    columns = columns or []
    names = index.select(*columns).columns
    frame = index.select(
        F.col(quote_name(key)).alias(key),
        F.col(quote_name(version)).alias("__v"),
        F.when(predicate, F.struct(F.lit(True).alias("__m"), *columns)).alias("__row"),
    )
    latest = latest_rows(frame, key, "__v").where(F.col("__row").isNotNull())
    return latest.select(F.col(quote_name(key)), *[F.col("__row").getField(name).alias(name) for name in names])


def latest_matching_keys(
    index: DataFrame, predicate: Column, key: str = ENTRY_KEY, version: str = VERSION_COLUMN
) -> DataFrame:
    """The keys of the entries whose latest row meets ``predicate``.

    Shuffles only (key, version, flag); the row bodies never move.
    """
    narrow = index.select(
        F.col(quote_name(key)).alias(key),
        F.col(quote_name(version)).alias("__v"),
        F.coalesce(predicate, F.lit(False)).alias("__m"),
    )
    return narrow.groupBy(quote_name(key)).agg(F.max_by("__m", "__v").alias("__m")).where("__m").select(quote_name(key))


def count_latest_matching(
    index: DataFrame, predicate: Column, key: str = ENTRY_KEY, version: str = VERSION_COLUMN
) -> int:
    """Number of entries whose latest row meets ``predicate``."""
    return latest_matching_keys(index, predicate, key, version).count()


def counted_ranges(keys: DataFrame, ranges: int, key: str = ENTRY_KEY) -> list:
    """The keys dealt into ranges without sorting them: each range's number, count ``n`` and ``last`` key."""
    return (
        keys.select(F.col(quote_name(key)).alias("entry_id"))
        .repartitionByRange(ranges, "entry_id")
        .groupBy(F.spark_partition_id().alias("__range"))
        .agg(F.count(F.lit(1)).alias("n"), F.max("entry_id").alias("last"))
        .orderBy("__range")
        .collect()
    )


def first_by_key(rows: DataFrame, n: int, key: str = ENTRY_KEY, matches: DataFrame | None = None) -> DataFrame:
    """The rows in the ranges of keys that hold the first ``n`` matches: these, and less than one range more.

    Ranking what this returns puts about ``n`` rows in order, however many matches there are.
    The rows are the matches themselves, unless ``matches`` has the keys of these.
    """
    found = 0
    for held in counted_ranges(rows if matches is None else matches, LEAST_RANGES, key):
        found += held["n"]
        if found >= n:
            return rows.where(F.coalesce(F.col(quote_name(key)) <= F.lit(held["last"]), F.lit(True)))
    return rows


def rank_by_key(matches: DataFrame, key: str = ENTRY_KEY) -> RankedMatches:
    """Attach a global 1-based ``rank`` in ascending ``key`` order (see module doc)."""
    spark = matches.sparkSession
    ensure_checkpoint_dir(spark)
    ordered = matches.orderBy(F.col(quote_name(key)).asc()).checkpoint(eager=True)
    positioned = ordered.select(
        "*",
        F.spark_partition_id().alias(_PID),
        F.monotonically_increasing_id().alias(_MID),
    )
    counts = sorted(
        (r[_PID], r["n"])
        for r in positioned.groupBy(_PID).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets, running = [], 0
    for pid, n in counts:
        offsets.append((pid, running))
        running += n
    if not offsets:
        ranked = ordered.withColumn("rank", F.lit(None).cast("bigint")).limit(0)
        return RankedMatches(ranked, 0, key)
    offset_df = spark.createDataFrame(offsets, f"{_PID} int, __offset bigint")
    # The offset table has one row per partition, a size fixed by the
    # partition count rather than the data, so broadcasting it is safe.
    ranked = (
        positioned.join(F.broadcast(offset_df), _PID)
        .withColumn(
            "rank",
            F.col("__offset") + (F.col(_MID) - F.shiftleft(F.col(_PID).cast("bigint"), 33)) + 1,
        )
        .drop(_PID, _MID, "__offset")
    )
    return RankedMatches(ranked, running, key)


def limit_export(ranked: RankedMatches, max_entries: int | None = DEFAULT_MAX_ENTRIES) -> DataFrame:
    """The first ``min(max_entries, matches)`` matches with their rank."""
    return ranked.capped(max_entries)


def page_number(rank: Column, page_size: int) -> Column:
    return (F.floor((rank - 1) / F.lit(page_size)) + 1).cast("bigint")


def assign_pages(
    ranked: RankedMatches,
    page_size: int = DEFAULT_PAGE_SIZE,
    max_entries: int | None = DEFAULT_MAX_ENTRIES,
) -> DataFrame:
    """Consecutive pages numbered from 1; every page but the last is full."""
    check_positive("page_size", page_size)
    return ranked.capped(max_entries).withColumn("page", page_number(F.col("rank"), page_size))


def page_after(
    matches: DataFrame,
    cursor: str | None,
    page_size: int = DEFAULT_PAGE_SIZE,
    key: str = ENTRY_KEY,
) -> DataFrame:
    """The next ``page_size`` matches after ``cursor`` (exclusive) with rank 1..n.

    The cursor filter is pushed down and ``orderBy().limit()`` becomes a
    top-k per partition; the final numbering sees at most ``page_size`` rows.
    """
    check_positive("page_size", page_size)
    k = F.col(quote_name(key))
    after = matches if cursor is None else matches.where(k > F.lit(cursor))
    top = after.orderBy(k.asc()).limit(page_size)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(k.asc())))


def page_stats(
    ranked: RankedMatches,
    page_size: int = DEFAULT_PAGE_SIZE,
    max_entries: int | None = DEFAULT_MAX_ENTRIES,
) -> DataFrame:
    """Per page: rows exported, rows available and the cursor for the next page.

    The cursor is the page's greatest key when any match follows it, whether
    or not the cap lets it be exported; otherwise null.
    """
    key = F.col(quote_name(ranked.key))
    pages = assign_pages(ranked, page_size, max_entries)
    agg = pages.groupBy("page").agg(
        F.count(F.lit(1)).alias("num_entries_exported"),
        F.max(key).alias("__last"),
        F.max("rank").alias("__last_rank"),
    )
    return agg.select(
        "page",
        "num_entries_exported",
        F.lit(ranked.total).cast("bigint").alias("num_entries_available"),
        F.when(F.col("__last_rank") < F.lit(ranked.total), F.col("__last"))
        .otherwise(F.lit(None).cast("string"))
        .alias("next_page_after_value"),
    )


def page_cursor_walk(
    ranked: RankedMatches,
    page_size: int = DEFAULT_PAGE_SIZE,
    max_entries: int | None = DEFAULT_MAX_ENTRIES,
) -> DataFrame:
    """The pages the sequential cursor loop would write: first and last key, size.

    Every page is computed at once from the ranks; concatenated, the pages
    equal ``assign_pages``.
    """
    key = F.col(quote_name(ranked.key))
    pages = assign_pages(ranked, page_size, max_entries)
    return pages.groupBy("page").agg(
        F.min(key).alias("first_entry_id"),
        F.max(key).alias("last_entry_id"),
        F.count(F.lit(1)).alias("num_entries"),
    )


def export_summary(available: int, max_entries: int | None = DEFAULT_MAX_ENTRIES) -> dict:
    """Totals as the manifest reports them; the flag is true exactly when rows were dropped."""
    check_positive("max_entries", max_entries, allow_none=True)
    exported = available if max_entries is None else min(available, max_entries)
    return {
        "num_entries_exported": exported,
        "num_entries_available": available,
        "reached_max_entries_limit": available > exported,
    }


def approx_page_boundaries(
    keys: DataFrame, k: int = 100, key: str = ENTRY_KEY
) -> DataFrame:
    """``k - 1`` keys splitting the matches into ``k`` nearly equal ranges.

    The keys are dealt into many ranges without sorting them. Each range's
    number of keys and greatest key reach the driver, a few rows for each part
    whatever the data, and the boundaries follow from their running totals.
    """
    if k < 2:
        raise ValueError("k must be at least 2")
    spark = keys.sparkSession
    ranges = counted_ranges(keys, max(LEAST_RANGES, RANGES_PER_PART * k), key)
    ends = list(accumulate(r["n"] for r in ranges))
    rows = []
    for j in range(1, k) if ends else ():
        wanted = max(1, j * ends[-1] / k)
        above = min(bisect_left(ends, wanted), len(ends) - 1)
        nearest = above - 1 if above and wanted - ends[above - 1] < ends[above] - wanted else above
        rows.append((j, ranges[nearest]["last"]))
    return spark.createDataFrame(rows, "boundary_no int, entry_id string")
