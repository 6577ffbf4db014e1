"""Remove passages of many words that an earlier document already has.

Every run of 50 words of a document is a window. Windows are compared without
storing each of them: consecutive windows that share a minimiser, the smallest
hash of the word runs inside, travel together as one packed string to the
bucket of that minimiser. Equal windows have equal minimisers, so each bucket
finds its repeats on its own, on the words themselves.

A first, light pass counts minimisers. Those of a single document need not
travel, and those with more strings than a bucket may hold are not gathered:
their windows are reduced to digests and the first document of each is found by
a grouping that combines before it shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entryflow.llm.common import bit_filter, passes, prepare, stored
from entryflow.sources.tables import read_table

WINDOW_WORDS = 50
#: Share of a window's words in the word runs among which the minimiser is chosen. Short runs are shared by
#: texts that have no passage in common; long ones are met only in repeated passages.
SEED_SHARE = 0.4
#: Packed strings that a bucket gathers at most; minimisers with more are compared by digests.
BUCKET_STRINGS = 1_000
#: Windows of a packed string at most, so that a text of one repeated word makes no endless string.
STRING_WINDOWS = 1_000


def window_minimisers(words: list[bytes], window: int) -> np.ndarray:
    """The smallest hash of neighbouring words, ``SEED_SHARE`` of a window, in each window."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = max(1, int(SEED_SHARE * window))
    seeds = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        seeds = (seeds ^ hashes[i : len(seeds) + i]) * np.uint64(0x9E3779B97F4A7C15)
        seeds ^= seeds >> np.uint64(29)
    span, reach = window - size + 1, 1
    while reach < span:
        step = min(reach, span - reach)
        seeds = np.minimum(seeds[:-step], seeds[step:])
        reach += step
    return seeds.view(np.int64)


def _runs(text: str, window: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """A text's words, where runs of windows with one minimiser begin, and these minimisers."""
    words = text.encode().split()
    if len(words) < window:
        return words, np.zeros(0, np.int64), np.zeros(0, np.int64)
    smallest = window_minimisers(words, window)
    places, new = np.arange(len(smallest)), np.append(True, smallest[1:] != smallest[:-1])
    begins = np.flatnonzero((places - np.maximum.accumulate(np.where(new, places, 0))) % STRING_WINDOWS == 0)
    return words, begins, smallest[begins]


def count_minimisers(docs: DataFrame, window: int) -> DataFrame:
    """How often each minimiser occurs, and the first and last document with it."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_runs(t, window)[2] for t in batch.column("text").to_pylist()]
            owners = np.repeat(np.arange(len(found)), [len(f) for f in found])
            yield pa.record_batch(
                [np.concatenate([np.zeros(0, np.int64), *found]), batch.column("doc_id").take(pa.array(owners, pa.int64()))],
                names=["minimiser", "doc_id"],
            )

    rows = docs.select("doc_id", "text").mapInArrow(read, "minimiser long, doc_id long")
    return rows.groupBy("minimiser").agg(
        F.count("*").alias("runs"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )


def bucket_repeats(rows: DataFrame, window: int) -> DataFrame:
    """Spans of repeated windows from packed strings (minimiser, doc_id, begin, packed).

    Each bucket is read in order of its minimisers; within one, the smallest
    document of every different window is found first.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[tuple] = []
        last = None
        for batch in batches:
            out: list[tuple] = []
            for minimiser, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if minimiser != last:
                    out += repeats(group)
                    group, last = [], minimiser
                group.append(row)
            yield spans(out)
        yield spans(repeats(group))

    def repeats(group: list[tuple]) -> list[tuple]:
        if len({doc for doc, _, _ in group}) < 2:
            return []
        cut: dict[bytes, list[bytes]] = {}
        first: dict[bytes, int] = {}
        for doc, _, packed in sorted(group, key=lambda row: row[0]):
            if packed not in cut:
                ends = [i for i, c in enumerate(packed) if c == 32] + [len(packed)]
                starts = [0, *(e + 1 for e in ends)]
                cut[packed] = [packed[a:b] for a, b in zip(starts, ends[window - 1 :], strict=False)]
                for text in cut[packed]:
                    first.setdefault(text, doc)
        found = []
        for doc, begin, packed in group:
            again = np.array([first[text] < doc for text in cut[packed]])
            edges = np.flatnonzero(np.diff(again, prepend=False, append=False)).tolist()
            found += [(doc, begin + a, begin + b - 1 + window) for a, b in zip(edges[::2], edges[1::2], strict=True)]
        return found

    def spans(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found, strict=True)) or [()] * 3
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int32(), pa.int32()), strict=True)],
                               names=["doc_id", "begin", "end"])

    return rows.repartition("minimiser").sortWithinPartitions("minimiser").mapInArrow(read, "doc_id long, begin int, end int")


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS, bucket_strings: int = BUCKET_STRINGS) -> DataFrame:
    """Runs of words that repeat an earlier document: (doc_id, begin, end), with ``end`` outside.

    Spans of a document may overlap. Order among documents is by doc_id; rows
    that share one count as one document, rows without one are left alone.
    """
    docs = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    counts = stored(count_minimisers(docs, window), "minimisers")
    several = counts.where("first < last")
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(bit_filter(several.select("minimiser")))
    hot_filter = bit_filter(several.where(F.col("runs") > bucket_strings).select("minimiser"))
    hot = context.broadcast(hot_filter)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                words, begins, smallest = _runs(text, window)
                ends = np.append(begins[1:], len(words) - window + 1) + window - 1
                for i in np.flatnonzero(passes(shared.value, smallest) & ~passes(hot.value, smallest)).tolist():
                    rows.append((int(smallest[i]), doc, int(begins[i]), b" ".join(words[begins[i] : ends[i]])))
            yield table(rows, ["minimiser", "doc_id", "begin", "packed"], [pa.int64(), pa.int64(), pa.int32(), pa.binary()])

    def pack_hot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                words, begins, smallest = _runs(text, window)
                ends = np.append(begins[1:], len(words) - window + 1) + window - 1
                for i in np.flatnonzero(passes(hot.value, smallest)).tolist():
                    packed = b" ".join(words[begins[i] : ends[i]])
                    rows.append((xxhash.xxh3_128_digest(packed), doc, int(begins[i]), int(ends[i]), packed))
            yield table(rows, ["run", "doc_id", "begin", "end", "packed"],
                        [pa.binary(), pa.int64(), pa.int32(), pa.int32(), pa.binary()])

    def table(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [()] * len(names)
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    spans = bucket_repeats(docs.mapInArrow(pack, "minimiser long, doc_id long, begin int, packed binary"), window)
    if not hot_filter.any():
        return spans
    runs = stored(
        docs.mapInArrow(pack_hot, "run binary, doc_id long, begin int, end int, packed binary"), "hot-runs"
    )
    return spans.union(hot_repeats(runs, window))


def _ranges(places: Column) -> Column:
    """The runs of consecutive numbers in a sorted list of different ones, as structs (first, last)."""
    firsts = F.filter(places, lambda p, i: ~F.coalesce(F.get(places, i - 1) == p - 1, F.lit(False)))
    lasts = F.filter(places, lambda p, i: ~F.coalesce(F.get(places, i + 1) == p + 1, F.lit(False)))
    return F.zip_with(firsts, lasts, lambda a, b: F.struct(a.alias("first"), b.alias("last")))


def hot_repeats(runs: DataFrame, window: int) -> DataFrame:
    """Spans of repeated windows among packed strings (run, doc_id, begin, end, packed) of any skew.

    ``run`` is the string's digest. A string that an earlier document has too
    is repeated as a whole, so only the first document of each different string
    looks at single windows.
    """

    def windows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for run, first, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = packed.split()
                rows += [(xxhash.xxh3_128_digest(b" ".join(words[i : i + window])), run, first, i)
                         for i in range(len(words) - window + 1)]
            columns = list(zip(*rows, strict=True)) or [()] * 4
            yield pa.record_batch(
                [pa.array(c, k) for c, k in zip(columns, (pa.binary(), pa.binary(), pa.int64(), pa.int32()), strict=True)],
                names=["window", "run", "first", "place"],
            )

    different = runs.groupBy("run").agg(F.min("doc_id").alias("first"), F.first("packed").alias("packed"))
    windows = stored(different.mapInArrow(windows_of, "window binary, run binary, first long, place int"), "hot-windows")
    earliest = windows.groupBy("window").agg(F.min("first").alias("earliest"), F.max("first").alias("last"))
    again = (
        windows.join(earliest.where("earliest < last"), "window").where("earliest < first")
        .groupBy("run").agg(_ranges(F.sort_array(F.collect_set("place"))).alias("ranges"))
    )
    firsts = windows.groupBy("run").agg(F.min("first").alias("first")).join(again, "run", "left")
    marked = runs.select("run", "doc_id", "begin", "end").join(firsts, "run")
    whole = marked.where("first < doc_id").select("doc_id", "begin", "end")
    part = marked.where("first = doc_id").select("doc_id", "begin", F.explode("ranges").alias("range"))
    return whole.union(part.select("doc_id", F.col("begin") + F.col("range.first"), F.col("begin") + F.col("range.last") + window))


def cut_spans():
    """A column function: a text's words outside the spans, with the numbers of all and of removed words."""

    @F.arrow_udf("struct<text: string, n_words: long, n_removed: long>")
    def cut(texts: pa.Array, begins: pa.Array, ends: pa.Array) -> pa.Array:
        found = []
        for text, begin, end in zip(texts.to_pylist(), begins.to_pylist(), ends.to_pylist(), strict=True):
            words = (text or "").encode().split()
            gone = np.zeros(len(words) + 1, np.int64)
            np.add.at(gone, np.minimum(np.array(begin or [], np.int64), len(words)), 1)
            np.add.at(gone, np.minimum(np.array(end or [], np.int64), len(words)), -1)
            covered = np.cumsum(gone)[:-1] > 0
            kept = [w for w, c in zip(words, covered.tolist(), strict=True) if not c] if begin else words
            found.append({"text": b" ".join(kept).decode(), "n_words": len(words), "n_removed": len(words) - len(kept)})
        return pa.array(found, pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]))

    return cut


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, bucket_strings: int = BUCKET_STRINGS) -> DataFrame:
    """Each document's words that no earlier document's window covers: (doc_id, text, n_words, n_removed).

    A null text counts as one without words.
    """
    prepare(docs.sparkSession)
    spans = repeated_spans(docs, window, bucket_strings).groupBy("doc_id").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    joined = docs.select("doc_id", "text").join(spans, "doc_id", "left")
    return joined.select("doc_id", cut_spans()("text", "spans.begin", "spans.end").alias("cut")).select("doc_id", "cut.*")


def passage_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated passages from all of ``documents``.

    One row per document: doc_id, n_words, n_removed and kept_sha256 of the kept words.
    """
    return drop_repeated_passages(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )
