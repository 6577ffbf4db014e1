"""Shared pieces of the text operators: shared-folder tables, text buffers,
bounded groups and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entryflow.session import ensure_checkpoint_dir, new_work_dir, ship_package

#: Bytes of text that a Python step turns into arrays at once.
PIECE_BYTES = 4 << 20
#: Rows and bytes that Spark hands to a Python worker at once; texts can be long.
BATCH_ROWS, BATCH_BYTES = 1_000, 16 << 20


def prepare(spark: SparkSession) -> None:
    """Ready a session for the Python steps: ship the package, bound the batches."""
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write a frame as a table in the shared folder and read it back.

    Later reads start from the files, so a lost executor costs a task, not the
    work before it, and nothing is computed twice.
    """
    spark = frame.sparkSession
    path = new_work_dir(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


_MARKS = bytes(c if c == 10 or c > 127 or chr(c).isalnum() else 32 for c in range(256))


def plain(text: str | None) -> bytes:
    """Lower-cased UTF-8 text with spaces for all ASCII marks; line breaks stay."""
    return (text or "").lower().encode().translate(_MARKS)


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts (and ends)."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[starts[0] : starts[-1]], starts - starts[0]


def text_pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of a text column of about ``limit`` bytes, one text at least."""
    if not len(column):
        return
    _, starts = flat_text(column)
    cuts = np.flatnonzero(np.diff(starts[:-1] // limit, prepend=-1))
    for begin, end in zip(cuts, [*cuts[1:], len(column)], strict=True):
        yield column.slice(begin, end - begin)


def letter_grams(column: pa.Array, order: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of the texts as 32-bit numbers, and how many each text has.

    Letters count in lower case; anything else in ASCII separates words and is
    one space. Each text starts with as many spaces as an n-gram is long, so that no
    n-gram holds letters of two texts.
    """
    letters = np.arange(256, dtype=np.uint8)
    letters[:128] = 32
    letters[97:123] = np.arange(97, 123)
    flat, starts = flat_text(pc.utf8_lower(column))
    lengths = np.diff(starts) + order
    begins = np.cumsum(lengths) - lengths
    padded = np.full(int(lengths.sum()), 32, np.uint8)
    padded[np.arange(len(flat)) + np.repeat(begins + order - starts[:-1], np.diff(starts))] = letters[flat]
    keep = np.ones(len(padded), bool)
    keep[1:] = (padded[1:] != 32) | (padded[:-1] != 32)
    keep[begins[:, None] + np.arange(order)] = True
    text = np.append(padded[keep], np.full(order - 1, 32, np.uint8)).astype(np.uint32)
    grams = np.zeros(len(text) - order + 1, np.uint32)
    for i in range(order):
        grams = (grams << np.uint32(8)) | text[i : len(text) - order + 1 + i]
    return grams, np.add.reduceat(keep, begins, dtype=np.int64)


def labelled_sample(labels: DataFrame, column: str, rows: int) -> DataFrame:
    """At most ``rows`` labelled documents as (doc_id, label), the same ones on every run.

    Rows without a document or with a label other than 0 and 1 are left out;
    a document labelled twice counts by its greater label.
    """
    return (
        labels.where(F.col("doc_id").isNotNull() & F.col(column).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(column).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )


#: Bits of a filter that every task gets (16 MB), for any corpus.
FILTER_BITS = 27


def bit_filter(values: DataFrame) -> np.ndarray:
    """A bit for each range of 64-bit hashes that holds one of ``values``, a frame of one column.

    Its size is fixed: with more values, more others pass, but none of them is lost.
    """
    value = F.col(values.columns[0])
    place = F.shiftrightunsigned(value, 64 - FILTER_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))
    rows = values.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    table[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return table


def passes(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which 64-bit hashes may be among those that a ``bit_filter`` was built from."""
    place = values.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def bounded_groups(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """Gather the rows of each key into ``members``, never more than about 2 x ``limit`` at once.

    A key with more rows is dealt into chunks by hash, and each pair of chunks
    becomes a group of its own: any two rows of a key still meet in some group,
    and a hot key is spread over many tasks. Rows without a key or alone with
    theirs are left out before anything is gathered.
    """
    shared = (
        rows.groupBy(key)
        .agg(F.count("*").alias("__rows"))
        .where(F.col("__rows") > 1)
        .select(key, F.ceil(F.col("__rows") / limit).cast("int").alias("__chunks"))
    )
    values = [c for c in rows.columns if c != key]
    chunks = F.col("__chunks")
    own = F.pmod(F.xxhash64(*values), chunks).cast("int")
    return (
        rows.join(shared, key)
        .withColumn("__own", own)
        .withColumn("__other", F.explode(F.sequence(F.lit(0), chunks - 1)))
        .withColumn("__low", F.least("__own", "__other"))
        .withColumn("__high", F.greatest("__own", "__other"))
        .repartition(key, "__low", "__high")
        .groupBy(key, "__low", "__high")
        .agg(F.collect_list(F.struct(*values)).alias("members"))
        .where(F.size("members") > 1)
        .select(key, "members")
    )


class Forest:
    """Union-find over the rows 0..n-1 of one bounded group."""

    def __init__(self, n: int) -> None:
        self.parent = list(range(n))

    def root(self, i: int) -> int:
        parent = self.parent
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def join(self, i: int, j: int) -> bool:
        """Link two rows; false if they were connected before."""
        i, j = self.root(i), self.root(j)
        if i == j:
            return False
        self.parent[max(i, j)] = min(i, j)
        return True


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id, as (id, component).

    ``links`` holds pairs (a, b). Alternating star operations: every node hands
    its neighbours to its smallest neighbour until all components are stars,
    which takes a number of rounds logarithmic in the longest chain. Each round
    is a grouping with map-side combine and a join; its result is checkpointed.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = (
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a != b").distinct().checkpoint()
    )
    mark = None
    while (now := _fingerprint(edges)) != mark:
        mark = now
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smaller = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(smaller, "a").select(
            F.explode(F.array(F.struct("a", "least"), F.struct(F.col("b").alias("a"), "least"))).alias("edge")
        )
        edges = small.select("edge.a", F.col("edge.least").alias("b")).where("a != b").distinct().checkpoint()
    members = edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
    return stored(members, "components")


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
