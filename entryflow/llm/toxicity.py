"""Toxicity scores from two class-conditional Kneser-Ney models over letters.

Both models predict a byte of lower-cased text from the three before it. Each
takes the counts of its own class and backs off, with absolute discounting, to
one shared distribution built from the kinds of expressions seen in the whole
corpus. A rare expression therefore costs about the same under both models, and
only expressions that one class uses more often tell them apart. A document's
score compares the two log-likelihoods per byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entryflow.llm.common import labelled_sample, letter_grams, prepare, text_pieces
from entryflow.sources.tables import read_table

DISCOUNT = 0.75
#: Slots of the broadcast table of log-ratios: its size is fixed (16 MB) for any corpus.
SLOT_BITS = 22
#: At most so many labelled documents take part in the class counts and the calibration.
LABELLED_ROWS = 200_000
THRESHOLD = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Log-ratios by n-gram slot, and the weights that turn a document's means into a score."""

    ratios: Broadcast
    weights: tuple[float, float, float]


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint32(2654435761)) >> np.uint32(32 - SLOT_BITS)


def ngram_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts of every n-gram of the corpus: (gram, seen, toxic, ordinary).

    ``labels`` is a bounded sample of (doc_id, label); its documents add to the
    counts of their class, all documents to ``seen``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, begin = batch.column("label").to_numpy(zero_copy_only=False), 0
            for piece in text_pieces(batch.column("text")):
                grams, sizes = letter_grams(piece)
                label = np.repeat(labels[begin : begin + len(piece)], sizes)
                begin += len(piece)
                found, seen = np.unique(grams, return_counts=True)
                columns = [found.astype(np.int64), seen]
                for value in (1, 0):
                    own, n = np.unique(grams[label == value], return_counts=True)
                    counts = np.zeros(len(found), np.int64)
                    counts[np.searchsorted(found, own)] = n
                    columns.append(counts)
                yield pa.record_batch(columns, names=["gram", "seen", "toxic", "ordinary"])

    marked = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id", "left")
    counts = marked.select("text", F.coalesce("label", F.lit(-1)).alias("label")).mapInArrow(
        count, "gram long, seen long, toxic long, ordinary long"
    )
    return counts.groupBy("gram").agg(*(F.sum(c).alias(c) for c in ("seen", "toxic", "ordinary")))


def log_ratios(counts: DataFrame) -> DataFrame:
    """log P(byte | context, toxic) - log P(byte | context, ordinary) of every n-gram.

    The shared lower order counts in how many contexts a shorter n-gram occurs.
    Every window holds the n-grams that share all but one or two bytes, so it is
    bounded by the byte alphabet.
    """
    over = Window.partitionBy
    suffix = F.col("gram").bitwiseAND(0xFFFFFF)
    frame = (
        counts.withColumn("context", F.shiftright("gram", 8))
        .withColumn("suffix", suffix)
        .withColumn("middle", F.shiftright(suffix, 8))
        .withColumn("kinds", F.count("*").over(over("suffix")))
        .withColumn("middle_kinds", F.count("*").over(over("middle")))
        # Each suffix adds 1 / kinds in each of its rows: together, the number of suffixes.
        .withColumn("suffixes", F.sum(1 / F.col("kinds")).over(over("middle")))
    )
    shared = (
        F.greatest(F.col("kinds") - DISCOUNT, F.lit(0.0)) + DISCOUNT * F.col("suffixes") / 256
    ) / F.col("middle_kinds")

    def log_probability(own: str) -> Column:
        total = F.sum(own).over(over("context"))
        kinds = F.sum(F.when(F.col(own) > 0, 1).otherwise(0)).over(over("context"))
        left = F.when(total > 0, DISCOUNT * kinds / total).otherwise(1.0)
        seen = F.greatest(F.col(own) - DISCOUNT, F.lit(0.0)) / F.greatest(total, F.lit(1))
        return F.log(seen + left * shared)

    return frame.select("gram", "seen", (log_probability("toxic") - log_probability("ordinary")).alias("ratio"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic) and the texts of all ``docs``.

    One labelled document in five stays out of the class counts and calibrates
    the score instead. If those are not of both classes, nothing tells toxic
    texts from others, and every score is 0.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")  # other columns may be named like those added here
    sample = labelled_sample(labels, "toxic", labelled_rows)
    calibrates = F.pmod(F.xxhash64(F.lit("calibration"), "doc_id"), F.lit(5)) == 0
    ratios = log_ratios(ngram_counts(docs, sample.where(~calibrates)))
    slot = F.shiftright((F.col("gram") * 2654435761).bitwiseAND(0xFFFFFFFF), 32 - SLOT_BITS)
    rows = ratios.groupBy(slot.alias("slot")).agg(
        (F.sum(F.col("ratio") * F.col("seen")) / F.sum("seen")).cast("float").alias("ratio")
    ).toPandas()
    table = np.zeros(1 << SLOT_BITS, np.float32)
    table[rows["slot"].to_numpy(np.int64)] = rows["ratio"].to_numpy()
    broadcast = spark.sparkContext.broadcast(table)
    held = (
        docs.join(F.broadcast(sample.where(calibrates)), "doc_id")
        .select(log_likelihood_gap(broadcast)("text").alias("gap"), "label")
        .select("gap.*", "label").toPandas()
    )
    return ToxicityModel(broadcast, fit_logistic(held[["mean", "excess"]].to_numpy(float), held["label"].to_numpy()))


def fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, float, float]:
    """Weights of a logistic regression by Newton steps, with a light ridge; a share of 0 without both labels."""
    if len(set(labels.tolist())) < 2:
        return -np.inf, *[0.0] * features.shape[1]
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    weights = np.array([np.log(share / (1 - share)), *np.zeros(features.shape[1])])
    x = np.column_stack([np.ones(len(features)), features])
    ridge = np.diag([1e-9, *np.full(features.shape[1], 1e-4)])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge
        step = np.linalg.solve(hessian, x.T @ (labels - p) - ridge @ weights)
        weights = weights + step * min(1.0, 5 / np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return tuple(float(w) for w in weights)


def log_likelihood_gap(ratios: Broadcast):
    """A column function: by how much the toxic model explains a text better, per byte.

    ``mean`` is the difference of the two length-normalised log-likelihoods;
    ``excess`` is the part of it from expressions at least e times likelier in
    toxic text, which a long ordinary rest doesn't cancel.
    """

    @F.arrow_udf("struct<mean: double, excess: double>")
    def gap(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = ratios.value
        for column in texts:
            means, excesses = [np.zeros(0)], [np.zeros(0)]
            for piece in text_pieces(column):
                grams, sizes = letter_grams(piece)
                ratio = table[_slots(grams)].astype(float)
                begins = np.cumsum(sizes) - sizes
                means.append(np.add.reduceat(ratio, begins) / sizes)
                excesses.append(np.add.reduceat(np.maximum(ratio - 1, 0), begins) / sizes)
            yield pa.StructArray.from_arrays(
                [np.concatenate(means), np.concatenate(excesses)], names=["mean", "excess"]
            )

    return gap


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1 for every whole text; null and empty texts have one too."""
    constant, mean, excess = model.weights
    gap = docs.withColumn("__gap", log_likelihood_gap(model.ratios)("text"))
    logit = constant + mean * F.col("__gap.mean") + excess * F.col("__gap.excess")
    return gap.withColumn(column, 1 / (1 + F.exp(-logit))).drop("__gap")


def reject_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose toxicity is below ``threshold``, with their own columns.

    All of them, if the labels that calibrate the score are not both toxic and ordinary.
    """
    prepare(docs.sparkSession)
    scored = score_toxicity(docs, fit_toxicity(docs, labels), "__toxicity")
    return scored.where(F.col("__toxicity") < threshold).drop("__toxicity")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document of ``documents``; a quarter of the labels is held out.

    One row per document: doc_id, held_out (its label was not used), score and
    predicted (1 from a score of 0.3).
    """
    prepare(spark)
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return score_toxicity(docs.select("doc_id", "text"), model, "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
