"""Grade documents with an ordinal cumulative-link regression on rated examples.

All grades share one weight vector over hashed text features. Rising thresholds cut its score
into grades: the chance of a grade above k is the logistic function of score minus threshold k.
The expected grade ranks documents, and the chance of the top grade selects them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURE_BITS = 16
# At most this many rated documents are used for fitting, chosen by a hash of their id.
FIT_ROWS = 16_000
ROUNDS, STEP, DECAY = 150, 0.05, 1e-4
# A document is selected from this chance of the top grade on.
LEAST_CHANCE = 0.7


@lru_cache(maxsize=200_000)
def _slot(feature: str) -> int:
    return xxhash.xxh3_64_intdigest(feature.encode("utf-8", "surrogatepass")) >> (64 - FEATURE_BITS)


def features(text: str | None) -> np.ndarray:
    """The distinct hashed features of a text.

    They are the beginnings and endings of its words, its length class and how often a word
    repeats the one before. Word parts carry over to inflected and rare forms.
    """
    tokens = text.lower().split() if text else []
    distinct = set(tokens)
    found = {"<" + w[:4] for w in distinct} | {w[-3:] + ">" for w in distinct}
    repeats = sum(map(str.__eq__, tokens, tokens[1:])) / len(tokens) if tokens else 0
    found |= {f"length {len(tokens).bit_length()}", f"repeats {min(9, int(repeats * 20))}"}
    return np.unique(np.fromiter(map(_slot, found), np.int32, len(found)))


@dataclass
class GradeModel:
    """Shared feature weights and one threshold between each grade and the next."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, score: np.ndarray) -> np.ndarray:
        """The chance that the grade is above 0, above 1, ... for each score."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - np.asarray(score)[..., None], -60, 60)))


def fit(samples: list[np.ndarray], grades: np.ndarray, levels: int) -> GradeModel:
    """Maximum-likelihood fit of grades 0 to ``levels`` - 1, by Adam over all samples.

    Thresholds start from the grades' shares and keep their order. Without samples every text gets
    the same chances.
    """
    weights = np.zeros(1 << FEATURE_BITS)
    share = np.array([(np.sum(grades > k) + 0.5) / (len(grades) + 1) for k in range(levels - 1)])
    thresholds = np.maximum.accumulate(np.log(1 - share) - np.log(share))
    if not len(samples):
        return GradeModel(weights, thresholds)
    slots, ends = np.concatenate(samples), np.cumsum([len(s) for s in samples])
    row, starts = np.repeat(np.arange(len(samples)), [len(s) for s in samples]), np.r_[0, ends[:-1]]
    momentum, spread = np.zeros((2, len(weights) + levels - 1))
    for turn in range(1, ROUNDS + 1):
        score = np.add.reduceat(weights[slots], starts)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        # The likelihood of grade g is s(edge[g+1] - score) - s(edge[g] - score), s the logistic.
        low, high = (1 / (1 + np.exp(-np.clip(edges[grades + k] - score, -60, 60))) for k in (0, 1))
        chance = np.maximum(high - low, 1e-12)
        by_high, by_low = high * (1 - high) / chance, low * (1 - low) / chance
        slope = np.concatenate([
            np.bincount(slots, (by_high - by_low)[row], len(weights)) / len(grades) + DECAY * weights,
            [(by_low[grades == k + 1].sum() - by_high[grades == k].sum()) / len(grades) for k in range(levels - 1)]])
        momentum = 0.9 * momentum + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope ** 2
        move = STEP * (momentum / (1 - 0.9 ** turn)) / (np.sqrt(spread / (1 - 0.99 ** turn)) + 1e-8)
        weights -= move[:len(weights)]
        thresholds = np.maximum.accumulate(thresholds - move[len(weights):])
    return GradeModel(weights, thresholds)


def rated_features(docs: DataFrame, ratings: DataFrame, most: int = FIT_ROWS) -> list[tuple[int, np.ndarray]]:
    """Grade and features of at most ``most`` rated documents, chosen by a hash of their id."""
    sample = (ratings.where("doc_id is not null and grade is not null").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).select("doc_id", "grade"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = [features(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(slots, pa.list_(pa.int32()))], ["grade", "slots"])

    # The sample has a fixed bound, so its ids may go to every executor.
    rated = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
             .select(F.col("grade").cast("int"), "text")
             .mapInArrow(extract, "grade int, slots array<int>").toArrow())
    return [(grade, slots.values.to_numpy()) for grade, slots in zip(rated["grade"].to_pylist(), rated["slots"])]


def train_grades(docs: DataFrame, ratings: DataFrame, levels: int = 3, most: int = FIT_ROWS) -> GradeModel:
    """Fit on rated documents: ``ratings`` has ``doc_id`` and ``grade`` (0 to ``levels`` - 1).

    Documents without a rating are left out, as are ratings that are null or without a document.
    """
    # The order in which rows arrive varies; the fit should not.
    rated = sorted(rated_features(docs, ratings, most), key=lambda x: (x[0], xxhash.xxh3_64_intdigest(x[1].tobytes())))
    return fit([slots for _, slots in rated], np.array([grade for grade, _ in rated], np.int64), levels)


def grader(model: GradeModel) -> Callable[[Column], Column]:
    """A column function from text to a struct of ``expected_grade`` and ``top_chance``."""
    @F.arrow_udf("expected_grade double, top_chance double")
    def grade(texts: pa.Array) -> pa.Array:
        scores = np.fromiter((model.weights[features(text.as_py())].sum() for text in texts), float, len(texts))
        above = model.above(scores)
        return pa.StructArray.from_arrays(
            [pa.array(above.sum(axis=1)), pa.array(above[:, -1])], ["expected_grade", "top_chance"])

    return grade


def grade_documents(docs: DataFrame, model: GradeModel, least: float = LEAST_CHANCE) -> DataFrame:
    """Grade every text of ``docs`` (``doc_id``, ``text``).

    Returns one row per input row: ``doc_id``, ``expected_grade``, ``top_chance`` and ``selected``
    (whether the chance of the top grade is ``least`` or more). A null or empty text is graded by its
    length class alone.
    """
    return (docs.select("doc_id", grader(model)("text").alias("grade")).select("doc_id", "grade.*")
            .withColumn("selected", F.col("top_chance") >= least))


def select_documents(docs: DataFrame, model: GradeModel, least: float = LEAST_CHANCE) -> DataFrame:
    """The rows of ``docs`` whose text reaches the top grade with a chance of ``least`` or more."""
    return docs.where(grader(model)("text")["top_chance"] >= least)
