"""Text quality from trusted examples only, by positive-unlabelled learning.

Known good documents are the positives; the rest of the corpus is unlabelled
and holds good and bad ones. The classifier minimises the non-negative unbiased
risk: the loss on unlabelled texts as negatives, less what the good ones among
them add, never below zero. How many are good is estimated first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entryflow.llm.common import flat_text, labelled_sample, prepare, text_pieces
from entryflow.sources.tables import read_table

#: At most so many positives, and about as many unlabelled documents, take part in training.
SAMPLE_ROWS = 20_000
STEPS = 600
#: Kinds of bytes: other marks 0, then small letters, capitals, digits, spaces, line breaks, and so on.
KINDS = ["", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n", ".,;:", "!?", "|<>{}[]=_\\/", "'\"()-"]
WIDTH = len(KINDS) + 1


def text_shapes(column: pa.Array) -> np.ndarray:
    """One row of features per text: shares of neighbouring kinds of bytes, and how varied its words are."""
    kind = np.zeros(256, np.int64)
    for number, letters in enumerate(KINDS):
        kind[list(letters.encode())] = number
    kind[128:] = len(KINDS)
    rows = []
    for piece in text_pieces(column):
        flat, starts = flat_text(piece)
        kinds, sizes = kind[flat], np.diff(starts)
        owner = np.repeat(np.arange(len(piece)), sizes)
        inside = owner[1:] == owner[:-1]
        cell = (owner[1:] * WIDTH + kinds[1:]) * WIDTH + kinds[:-1]
        pairs = np.bincount(cell[inside], minlength=len(piece) * WIDTH**2).reshape(len(piece), -1)
        words = [(text or "").split() for text in piece.to_pylist()]
        count = np.array([len(w) for w in words])
        varied = np.array([len(set(w)) for w in words]) / np.maximum(count, 1)
        rows.append(np.column_stack([
            np.sqrt(pairs / np.maximum(sizes, 1)[:, None]), np.log1p(sizes), sizes / np.maximum(count, 1) / 10,
            varied, varied * np.log1p(count),
        ]))
    return np.concatenate([np.zeros((0, WIDTH**2 + 4)), *rows])


@dataclass(frozen=True)
class QualityModel:
    """A linear classifier over ``text_shapes``; ``prior`` is the estimated share of good documents."""

    weights: np.ndarray
    constant: float
    prior: float


def _descend(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None) -> np.ndarray:
    """Weights by Adam on the whole sample; without a prior, plain positive against unlabelled."""
    weights, mean, square = np.zeros((3, positive.shape[1]))
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    for step in range(1, STEPS + 1):
        p, u = positive @ weights, unlabelled @ weights
        as_good = positive.T @ (sigmoid(p) - 1) / len(p)
        as_bad, rest = positive.T @ sigmoid(p) / len(p), unlabelled.T @ sigmoid(u) / len(u)
        if prior is None:
            slope = as_good + rest
        elif np.logaddexp(0, u).mean() >= prior * np.logaddexp(0, p).mean():
            slope = prior * as_good + rest - prior * as_bad
        else:  # the estimated risk of bad texts fell below zero: undo that
            slope = prior * as_bad - rest
        slope = slope + 1e-4 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights = weights - 0.03 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of positives among the unlabelled, from scores of both.

    Above any threshold the unlabelled hold at least prior x the positives'
    share; where hardly any negatives are, they hold just that.
    """
    thresholds = np.quantile(positive, np.linspace(0.05, 0.8, 16))
    ratios = [(unlabelled >= t).mean() / (positive >= t).mean() for t in thresholds]
    return float(np.clip(min(ratios), 0.01, 0.99))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from the documents that ``labels`` (doc_id, quality) marks 1, and from unlabelled text.

    Marks of 0 are not used. Without positives every document scores 0.5.
    """
    trusted = labelled_sample(labels.where("quality = 1"), "quality", sample_rows)
    share = sample_rows / max(1, docs.count())
    drawn = F.coalesce(F.pmod(F.xxhash64(F.lit("unlabelled"), "doc_id"), F.lit(1_000_000)) < share * 1_000_000, F.lit(False))
    sample = (
        docs.select("doc_id", "text", drawn.alias("drawn")).join(F.broadcast(trusted), "doc_id", "left")
        .where("label = 1 or drawn").select(shapes()("text").alias("shape"), "label", "drawn").toArrow()
    )
    if not len(sample):
        return QualityModel(np.zeros(WIDTH**2 + 4), 0.0, 0.5)
    columns = {name: sample[name].combine_chunks() for name in sample.column_names}
    features = columns["shape"].flatten().to_numpy().reshape(len(sample), -1).astype(float)
    good = columns["label"].fill_null(0).to_numpy() == 1
    free = columns["drawn"].to_numpy(zero_copy_only=False)
    if not good.any() or not free.any():
        return QualityModel(np.zeros(features.shape[1]), 0.0, 0.5)
    middle, spread = features.mean(axis=0), features.std(axis=0)
    spread[spread < 1e-6] = np.inf
    scaled = np.column_stack([np.clip((features - middle) / spread, -8, 8), np.ones(len(features))])
    first = _descend(scaled[good], scaled[free], None)
    prior = estimate_prior(scaled[good] @ first, scaled[free] @ first)
    weights = _descend(scaled[good], scaled[free], prior)
    slopes = weights[:-1] / spread
    return QualityModel(slopes, float(weights[-1] - slopes @ middle), prior)


def shapes():
    """A column function: ``text_shapes`` as an array."""

    @F.arrow_udf("array<float>")
    def of(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            rows = text_shapes(column).astype(np.float32)
            yield pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())

    return of


def quality_score(model: QualityModel, text: str = "text") -> Column:
    """The probability, from 0 to 1, that a whole text is good; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            yield pa.array(1 / (1 + np.exp(-np.clip(text_shapes(column) @ model.weights + model.constant, -30, 30))))

    return score(text)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document of ``documents``; a third of the labels is held out.

    One row per document: doc_id, held_out (its label was not used), score and
    predicted (1 from a score of 0.5).
    """
    prepare(spark)
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_quality(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), quality_score(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
