"""Remove lines that repeat, word for word or nearly, across a corpus.

Lines are compared in plain form: lower case, without punctuation. Equal plain
lines are one form, however short. Other lines are compared by SimHash: each
third of a line has a fingerprint of its own, and a block is a pair of them. A
change within one third leaves one block as it was, so lines that share a block
are candidates; they count as one line if their edit similarity is high enough.
Of each connected group the first line stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entryflow.llm.common import bit_filter, bounded_groups, connected_components, passes, plain, prepare, stored
from entryflow.llm.near_duplicates import majority_bits
from entryflow.sources.tables import read_table

#: Shorter lines, in bytes of their plain form, repeat only if equal: one changed letter gives them another meaning.
LEAST_BYTES = 16
SIMILARITY = 0.8
#: Candidate lines whose texts meet in one task; larger groups are split into pairs of chunks.
GROUP_LINES = 2_000
#: Letters of scripts without spaces between words, each a unit of its own, or else a whole word.
_UNITS = re.compile(rb"[\xe0-\xef]..|[^\xe0-\xef]+", re.DOTALL)
_BLOCKS = ["block_1", "block_2", "block_3"]


def line_blocks(lines: list[list[bytes]], least_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Three SimHash blocks of each line, given by its words, and whether the line is long enough to have any."""
    hashes, begins, long_enough = [], [], np.zeros(len(lines), bool)
    for i, words in enumerate(lines):
        if sum(map(len, words)) + len(words) > least_bytes:
            units = words if all(map(bytes.isascii, words)) else [u for w in words for u in _UNITS.findall(w)]
            if len(units) > 2:
                long_enough[i] = True
                begins += [len(hashes) + len(units) * third // 3 for third in range(3)]
                hashes += map(xxhash.xxh64_intdigest, units)
    blocks = np.zeros((len(lines), 3), np.uint64)
    if begins:
        thirds = majority_bits(np.array(hashes, np.uint64), np.array(begins)).view(np.uint64).reshape(-1, 3)
        for block, (a, b) in enumerate(((0, 1), (0, 2), (1, 2))):
            mixed = thirds[:, a] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(block)
            mixed = ((mixed ^ mixed >> np.uint64(32)) + thirds[:, b]) * np.uint64(0xD6E8FEB86659FD93)
            blocks[long_enough, block] = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return blocks.view(np.int64), long_enough


def _lines(texts: pa.Array) -> tuple[list[int], list[int], list[list[bytes]]]:
    """Owner, place and words of every line that has any."""
    owners, places, lines = [], [], []
    for owner, text in enumerate(texts.to_pylist()):
        for place, line in enumerate(plain(text).split(b"\n")):
            if words := line.split():
                owners.append(owner)
                places.append(place)
                lines.append(words)
    return owners, places, lines


def line_forms(docs: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Every line with a letter or digit: (doc_id, version, line, form, block_1, block_2, block_3).

    ``line`` counts from 0; ``form`` is a 128-bit digest of the plain line.
    Lines that repeat only if equal have no blocks.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, places, lines = _lines(batch.column("text"))
            blocks, found = line_blocks(lines, least_bytes)
            forms = [xxhash.xxh3_128_digest(b" ".join(words)) for words in lines]
            owner = pa.array(owners, pa.int64())
            yield pa.record_batch(
                [batch.column("doc_id").take(owner), batch.column("version").take(owner), pa.array(places, pa.int32()),
                 pa.array(forms, pa.binary()), *(pa.array(b, mask=~found) for b in blocks.T)],
                names=["doc_id", "version", "line", "form", *_BLOCKS],
            )

    return docs.select("doc_id", "version", "text").mapInArrow(
        read, "doc_id long, version long, line int, form binary, block_1 long, block_2 long, block_3 long"
    )


def candidate_lines(docs: DataFrame, lines: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Different lines that may share a block with another: (form, text, blocks).

    The texts are read again rather than shuffled with all lines. A filter of
    fixed size tells each task which blocks two forms share.
    """
    blocks = lines.select(F.explode(F.array(*_BLOCKS)).alias("block"), F.xxhash64("form").alias("mark"))
    shared = blocks.where("block is not null").groupBy("block").agg(F.min("mark").alias("low"), F.max("mark").alias("high"))
    table = docs.sparkSession.sparkContext.broadcast(bit_filter(shared.where("low < high").select("block")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, _, lines = _lines(batch.column("text"))
            blocks, found = line_blocks(lines, least_bytes)
            near = passes(table.value, blocks) & found[:, None]
            texts = {b" ".join(lines[i]): i for i in np.flatnonzero(near.any(axis=1)).tolist()}
            yield pa.record_batch(
                [pa.array([xxhash.xxh3_128_digest(t) for t in texts], pa.binary()), pa.array([t.decode() for t in texts], pa.string()),
                 pa.array([blocks[i][near[i]].tolist() for i in texts.values()], pa.list_(pa.int64()))],
                names=["form", "text", "blocks"],
            )

    found = docs.select("text").mapInArrow(read, "form binary, text string, blocks array<long>")
    return found.groupBy("form").agg(F.first("text").alias("text"), F.first("blocks").alias("blocks"))


def edit_similarity(a: str, b: str, least: float) -> float:
    """1 - edits / length of the longer text; 0 as soon as it can't reach ``least``.

    Bit-parallel Levenshtein distance over what differs between the common
    start and end: bits of ``up`` and ``down`` say where a column of the distance
    table rises and falls, and one pass over the longer text updates them.
    """
    if len(a) > len(b):
        a, b = b, a
    longest = len(b)
    allowed = int((1 - least) * longest + 1e-9)
    if longest - len(a) > allowed:
        return 0.0
    start = len(commonprefix((a, b)))
    a, b = a[start:], b[start:]
    end = len(commonprefix((a[::-1], b[::-1])))
    a, b = a[: len(a) - end], b[: len(b) - end]
    edits = len(a) or len(b)
    if a:
        places: dict[str, int] = {}
        for i, letter in enumerate(a):
            places[letter] = places.get(letter, 0) | 1 << i
        full, last = (1 << len(a)) - 1, 1 << len(a) - 1
        up, down = full, 0
        for left, letter in zip(range(len(b) - 1, -1, -1), b, strict=True):
            equal = places.get(letter, 0)
            level = ((equal & up) + up ^ up) | equal
            right_up, right_down = down | full & ~(level | up), up & level
            edits += bool(right_up & last) - bool(right_down & last)
            if edits - left > allowed:
                return 0.0
            right_up, right_down = right_up << 1 | 1, right_down << 1
            up, down = full & (right_down | ~(equal | down | right_up)), full & right_up & (equal | down)
    return 1 - edits / max(1, longest) if edits <= allowed else 0.0


def similar_links(similarity: float):
    """A column function: links that connect the lines of a group that are similar enough."""
    kind = pa.list_(pa.struct([("a", pa.binary()), ("b", pa.binary())]))

    @F.arrow_udf("array<struct<a: binary, b: binary>>")
    def of(groups: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in groups:
            found = []
            for members in column.to_pylist():
                classes, links = np.arange(len(members)), []
                for i in range(1, len(members)):
                    others = np.arange(i)
                    while len(others):
                        j, others = int(others[0]), others[1:]
                        if edit_similarity(members[i]["text"], members[j]["text"], similarity) >= similarity:
                            classes[classes == classes[i]] = classes[j]
                            others = others[classes[others] != classes[i]]
                            links.append({"a": members[i]["form"], "b": members[j]["form"]})
                found.append(links)
            yield pa.array(found, kind)

    return of


def repeated_lines(docs: DataFrame, least_bytes: int = LEAST_BYTES, similarity: float = SIMILARITY) -> DataFrame:
    """The lines to remove, by document: (doc_id, version, removed) with the numbers of its repeated lines.

    Lines of one group are ordered by doc_id, version and place; all but the
    first are repeated. ``version`` tells apart different texts with one doc_id.
    """
    docs = docs.where("doc_id is not null and text is not null").select("doc_id", "version", "text")
    place = F.struct("doc_id", "version", "line")
    lines = stored(line_forms(docs, least_bytes), "lines")
    candidates = stored(candidate_lines(docs, lines, least_bytes), "candidate-lines")
    groups = bounded_groups(candidates.select(F.explode("blocks").alias("block"), "form", "text"), "block", GROUP_LINES)
    links = groups.select(F.explode(similar_links(similarity)("members")).alias("link")).select("link.*")
    same = connected_components(links).withColumnRenamed("id", "form")
    forms = lines.groupBy("form").agg(F.min(place).alias("first"), F.count("*").alias("uses"))
    classed = stored(
        forms.join(same, "form", "left").where("component is not null or uses > 1")
        .select("form", "first", F.coalesce("component", "form").alias("class")),
        "line-classes",
    )
    keepers = classed.groupBy("class").agg(F.min("first").alias("keeper"))
    # A stored table has a known size: if it is small, Spark sends it to the lines rather than shuffling them.
    repeated = stored(classed.join(keepers, "class").select("form", "keeper"), "repeated-forms")
    removed = (
        lines.select("doc_id", "version", "line", "form").join(repeated, "form").where(place != F.col("keeper"))
        .groupBy("doc_id", "version").agg(F.collect_set("line").alias("removed"))
    )
    return stored(removed, "repeated-lines")


def drop_repeated_lines(docs: DataFrame, column: str | None = None) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one; other columns stay.

    A document that loses all its lines stays, with an empty text. Null texts,
    documents without an id, and lines without a letter or digit are left as they are.
    Rows that share a doc_id and a text keep and lose the same lines. ``column``
    names a column that receives the number of removed lines.
    """
    prepare(docs.sparkSession)
    removed = F.coalesce("__removed", F.array().cast("array<int>"))
    kept = F.array_join(
        F.filter(F.split("text", "\n"), lambda line, place: ~F.array_contains(removed, place)), "\n"
    )
    version = F.xxhash64("text")
    repeated = repeated_lines(docs.select("doc_id", "text", version.alias("version"))).toDF("doc_id", "__version", "__removed")
    marked = docs.withColumn("__version", version).join(repeated, ["doc_id", "__version"], "left")
    text = F.when(F.col("__removed").isNull(), F.col("text")).otherwise(kept)
    found = marked.withColumn("text", text)
    if column:
        found = found.withColumn(column, F.size(removed).cast("long"))
    return found.select(*docs.columns, *([column] if column else []))


def line_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated lines from all of ``documents``.

    One row per document: doc_id, n_removed (lines) and kept_sha256 of the text that is left.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, "n_removed").select(
        "doc_id", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )
