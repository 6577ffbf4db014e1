"""Near-duplicate documents by SimHash, found with BK-trees.

A fingerprint's bits are the majority vote of the hashes of the text's word
shingles. Two fingerprints that differ in at most r bits agree in full on one
of r + 1 blocks of bits, so the fingerprints that share a block form a shard,
and each shard is searched with its own BK-tree: a node's children are keyed by
their distance to it, and a search follows only the edges within the radius.
Shards travel to tasks by shuffle; no fingerprints pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entryflow.llm.common import Forest, bounded_groups, connected_components, prepare, stored
from entryflow.sources.tables import read_table

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
#: Fingerprints of a shard that meet in one task; larger shards are split into pairs of chunks.
SHARD_ROWS = 2_000
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def shingle_hashes(text: bytes, words: int = SHINGLE_WORDS) -> list[int]:
    """XXH64 of every run of ``words`` words, or of all words if there are fewer; none without words."""
    tokens = text.translate(_LOWER).split()
    if not tokens:
        return []
    joined, digest = b" ".join(tokens), xxhash.xxh64_intdigest
    first = [0, *accumulate(len(t) + 1 for t in tokens)]
    last = first[min(words, len(tokens)) :]
    return [digest(joined[a : b - 1], SEED) for a, b in zip(first, last, strict=False)]


def majority_bits(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """For each run of hashes, a number with the bits that over half of them have set.

    Every sixteenth bit is summed at once in a 16-bit counter of its own, over
    pieces short enough that no counter overflows. Runs must not be empty.
    """
    pieces = np.union1d(begins, np.arange(0, len(hashes), 1 << 15))
    counts = np.zeros((len(pieces), 64), np.int64)
    for bit in range(16):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(0x0001000100010001), pieces)
        counts[:, bit::16] = lanes.astype("<u8").view("<u2").reshape(-1, 4)
    ones = np.add.reduceat(counts, np.searchsorted(pieces, begins), axis=0)
    sizes = np.diff(begins, append=len(hashes))
    return np.packbits(2 * ones > sizes[:, None], axis=1, bitorder="little").view("<i8").ravel()


def fingerprints(words: int = SHINGLE_WORDS):
    """A column function: the SimHash of every whole text; null counts as empty, and no words give 0."""

    @F.arrow_udf("long")
    def of(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            hashes = [np.array(shingle_hashes(t or b"", words), np.uint64) for t in column.cast(pa.binary()).to_pylist()]
            sizes = np.array([len(h) for h in hashes], np.int64)
            values, full = np.zeros(len(sizes), np.int64), sizes > 0
            if full.any():
                values[full] = majority_bits(np.concatenate(hashes), (np.cumsum(sizes) - sizes)[full])
            yield pa.array(values)

    return of


class BKTree:
    """Fingerprints keyed by their integer Hamming distance to their parent."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        node, place = 0, len(self.values)
        while place:
            distance = (value ^ self.values[node]).bit_count()
            child = self.children[node].setdefault(distance, place)
            if child == place:
                break
            node = child
        self.values.append(value)
        self.children.append({})

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Positions of the added fingerprints at most ``radius`` bits away."""
        open_nodes = [0] if self.values else []
        while open_nodes:
            node = open_nodes.pop()
            distance = (value ^ self.values[node]).bit_count()
            if distance <= radius:
                yield node
            children = self.children[node]
            if len(children) <= 2 * radius:
                open_nodes += [c for d, c in children.items() if abs(d - distance) <= radius]
            else:
                open_nodes += [children[d] for d in range(distance - radius, distance + radius + 1) if d in children]


def shard_links(radius: int):
    """A column function: links that connect what a shard's members are linked by.

    It returns a spanning forest, not all pairs: members - 1 links at most.
    """

    @F.arrow_udf("array<struct<a: long, b: long>>")
    def of(shards: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in shards:
            found = []
            for members in column.to_pylist():
                ids = [m["id"] for m in members]
                tree, forest, links = BKTree(), Forest(len(ids)), []
                for i, member in enumerate(members):
                    value = member["fingerprint"] & 0xFFFFFFFFFFFFFFFF
                    links += [{"a": ids[i], "b": ids[j]} for j in tree.within(value, radius) if forest.join(i, j)]
                    tree.add(value)
                found.append(links)
            yield pa.array(found, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return of


def blocks(fingerprint: str, count: int) -> Column:
    """The fingerprint's ``count`` blocks of bits, at least two, each with its number above its bits."""
    edges = [64 * i // count for i in range(count + 1)]
    value = F.col(fingerprint)
    return F.array(*(
        F.shiftrightunsigned(value, a).bitwiseAND((1 << (b - a)) - 1) + F.lit(i << 32)
        for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))
    ))


def fingerprint_links(nodes: DataFrame, radius: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Links (a, b) that connect all ``nodes`` (id, fingerprint) within ``radius`` bits of each other.

    Fingerprints must be distinct. The links are a connected subset of all such
    pairs, so components are complete while large groups stay linear in size.
    """
    shards = bounded_groups(nodes.withColumn("shard", F.explode(blocks("fingerprint", radius + 1))), "shard", shard_rows)
    return shards.select(F.explode(shard_links(radius)("members")).alias("link")).select("link.*")


def group_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Fingerprint and group of every document: (doc_id, fingerprint, component_id).

    ``component_id`` is the smallest doc_id that links of at most ``radius``
    bits lead to. Texts without words, null ones too, have fingerprint 0 and
    are linked like any other. A repeated doc_id keeps its rows.
    """
    prepare(docs.sparkSession)
    prints = stored(docs.select("doc_id", fingerprints(words)("text").alias("fingerprint")), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).where("id is not null")
    groups = connected_components(fingerprint_links(nodes, radius))
    # Two documents with one doc_id are one node for links, so fingerprints are looked up by their smallest document.
    classes = nodes.join(groups, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(classes, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest doc_id; columns as they were.

    Rows that share a doc_id stay or go together; rows without one stay.
    """
    kept = group_near_duplicates(docs, words, radius).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns).union(docs.where("doc_id is null"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all of ``documents`` by near-duplicate text.

    One row per document: doc_id, fingerprint (16 hex digits) and component_id,
    the smallest doc_id of its group.
    """
    groups = group_near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
