"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts with counts, up to three bytes deep.
A byte costs -log2 of its probability after the longest known context; each
context that hasn't seen it costs an escape, and the next shorter one is asked.
The statistics are frozen after training. The language whose tree encodes the
whole text in the fewest bits wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entryflow.llm.common import PIECE_BYTES, letter_grams, prepare, text_pieces
from entryflow.sources.tables import read_table

ORDER = 4
#: About so many documents of each language are learned from, chosen by a hash of their id.
DOCS_PER_LANGUAGE = 2_000
UNKNOWN = "und"


@dataclass(frozen=True)
class ContextTrees:
    """Code lengths of n-grams for all languages.

    ``grams[k]`` are the known n-grams of k bytes, sorted. ``costs[k]`` has the
    bits of each one's last byte after the others, by language, and
    ``escapes[k]`` the bits of leaving it as a context.
    """

    languages: list[str]
    grams: list[np.ndarray]
    costs: list[np.ndarray]
    escapes: list[np.ndarray]

    @classmethod
    def build(cls, counts: pd.DataFrame) -> ContextTrees:
        """From counts (lang, gram, seen) of the longest n-grams. Escapes weigh as much as the different bytes seen."""
        languages = sorted(set(counts["lang"]))
        column = np.searchsorted(languages, counts["lang"])
        grams, costs, escapes = [np.zeros(1, np.uint32)], [np.full((1, len(languages)), 8.0)], []
        for size in range(1, ORDER + 1):
            known, place = np.unique(counts["gram"].to_numpy(np.uint32) & np.uint32((1 << 8 * size) - 1), return_inverse=True)
            seen = np.zeros((len(known), len(languages)))
            np.add.at(seen, (place, column), counts["seen"])
            context = np.searchsorted(grams[-1], known >> np.uint32(8))
            context = np.minimum(context, len(grams[-1]) - 1)
            total, kinds = np.zeros((2, len(grams[-1]), len(languages)))
            np.add.at(total, context, seen)
            np.add.at(kinds, context, seen > 0)
            escape = np.where(total > 0, np.log2(np.maximum(total + kinds, 1) / np.maximum(kinds, 1)), 0)
            shorter = costs[-1][np.searchsorted(grams[-1], known & np.uint32((1 << 8 * (size - 1)) - 1))]
            own = np.log2(np.maximum(total + kinds, 1)[context] / np.maximum(seen, 1))
            escapes.append(escape)
            costs.append(np.where(seen > 0, own, escape[context] + shorter))
            grams.append(known)
        return cls(languages, grams, [c.astype(np.float32) for c in costs], [e.astype(np.float32) for e in escapes])

    def bits(self, grams: np.ndarray, size: int = ORDER) -> np.ndarray:
        """Code length of each n-gram's last byte after the bytes before it, by language."""
        if not size:
            return np.repeat(self.costs[0], len(grams), axis=0)
        known = self.grams[size]
        place = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        found = self.costs[size][place]
        if len(new := np.flatnonzero(known[place] != grams)):
            contexts, context = self.grams[size - 1], grams[new] >> np.uint32(8)
            place = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            escape = np.where((contexts[place] == context)[:, None], self.escapes[size - 1][place], 0)
            found[new] = escape + self.bits(grams[new] & np.uint32((1 << 8 * (size - 1)) - 1), size - 1)
        return found


def fit_languages(docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> ContextTrees:
    """Learn the trees from (doc_id, text, lang); rows without a language or text teach nothing."""
    docs = docs.where("lang is not null and text is not null and doc_id is not null")
    sizes = {row["lang"]: row["count"] for row in docs.groupBy("lang").count().collect()}
    if not sizes:
        return ContextTrees([], [], [], [])
    shares = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, docs_per_language / n))))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.get(F.array(shares[F.col("lang")]), F.lit(0)) * 1_000_000

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, begin = batch.column("lang").dictionary_encode(), 0
            for piece in text_pieces(batch.column("text")):
                grams, sizes = letter_grams(piece)
                codes = languages.indices.to_numpy()[begin : begin + len(piece)].astype(np.uint64)
                begin += len(piece)
                both, seen = np.unique(np.repeat(codes << np.uint64(32), sizes) | grams, return_counts=True)
                names = languages.dictionary.take(pa.array((both >> np.uint64(32)).astype(np.int64)))
                yield pa.record_batch([names, (both & np.uint64(0xFFFFFFFF)).astype(np.int64), seen], names=["lang", "gram", "seen"])

    counts = docs.where(chosen).select("lang", F.lower("text").alias("text")).mapInArrow(
        count, "lang string, gram long, seen long"
    )
    return ContextTrees.build(counts.groupBy("lang", "gram").agg(F.sum("seen").alias("seen")).toPandas())


def predict_language(trees: ContextTrees, text: str | Column = "text") -> Column:
    """A struct (lang, score) for every whole text.

    ``score`` is the winner's share of the probability that all trees give the
    text. Texts that are null or have no letter are ``und`` with score 0, as is
    every text if nothing was learned; equal code lengths go to the first name.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            names, scores = [], []
            for piece in text_pieces(column, PIECE_BYTES // len(trees.languages) + 1):
                grams, sizes = letter_grams(piece)
                lengths = np.add.reduceat(trees.bits(grams), np.cumsum(sizes) - sizes, axis=0, dtype=np.float64)
                best = lengths.argmin(axis=1)
                names += [trees.languages[i] for i in best]
                scores.append(1 / np.exp2(lengths.min(axis=1, keepdims=True) - lengths).sum(axis=1))
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), np.concatenate([np.zeros(0), *scores])], names=["lang", "score"]
            )

    text = F.col(text) if isinstance(text, str) else text
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not trees.languages:
        return unknown
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(F.lower(text))).otherwise(unknown)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document of ``documents``; a third of them is held out of training.

    One row per document: doc_id, held_out, lang_pred and score.
    """
    prepare(spark)
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    trees = fit_languages(docs.where(~held_out))
    return docs.select("doc_id", predict_language(trees).alias("found")).select(
        "doc_id", held_out.alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score"
    )
