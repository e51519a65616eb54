"""Text quality by a support-vector machine on naive-Bayes features.

Each text is the set of n-grams that it holds: its words, and runs of up to
three word shapes (case, digits, end mark, whether the word before is the
same). An indicator is scaled by its class log-count ratio, and a linear
model is fitted to the scaled sets by dual coordinate descent on the hinge
loss (Wang and Manning, "Baselines and Bigrams", ACL 2012; Hsieh et al., ICML
2008). Shapes carry over to words and languages never seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.llm.tables import text_slices
from firmlake.llm.words import NOT_SPACE, mix, run_hashes, span_hashes, text_bytes, word_spans

FEATURES = 1 << 18
SHAPE_RUN = 3
#: The model is fitted on at most this many labelled documents of each class,
#: picked by a hash of their id.
EXAMPLES_PER_CLASS = 4000
SMOOTHING, COST, EPOCHS = 1.0, 1.0, 15

_KINDS = np.full(256, 8, np.uint8)
_KINDS[[9, 10, 11, 12, 13, 32]] = 0
_KINDS[48:58] = 4
_KINDS[65:91] = 2
_KINDS[97:123] = 1
_KINDS[128:] = 16


def indicators(texts: pa.Array) -> list[np.ndarray]:
    """The features that each text has, as sorted distinct numbers."""
    raw, first_byte = text_bytes(texts)
    starts, ends = word_spans(raw, first_byte, NOT_SPACE)
    first = np.searchsorted(starts, first_byte)
    if not len(starts):
        return [np.zeros(0, np.int64) for _ in range(len(texts))]
    words = span_hashes(raw, starts, ends)
    same = np.concatenate([[False], words[1:] == words[:-1]])
    kinds = np.bitwise_or.reduceat(_KINDS[raw], starts).astype(np.uint64)
    last = np.where(_KINDS[raw[ends - 1]] == 8, raw[ends - 1], 0).astype(np.uint64)
    shapes = mix(kinds + (_KINDS[raw[starts]].astype(np.uint64) << np.uint64(8)) + (last << np.uint64(16)) + (same.astype(np.uint64) << np.uint64(24)))
    runs = [(1, words), *((n, run_hashes(shapes, n)) for n in range(1, SHAPE_RUN + 1))]
    runs = [(n, (h % np.uint64(FEATURES)).astype(np.int64)) for n, h in runs]
    return [np.unique(np.concatenate([h[a : max(a, b - n + 1)] for n, h in runs])) for a, b in zip(first[:-1], first[1:])]


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        features = pa.array([x.astype(np.int32) for x in indicators(batch.column("text"))], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), features], ["doc_id", "label", "features"])


@dataclass(frozen=True)
class QualityModel:
    """Log-count ratios and the weights of the ratios, both by feature."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Distance from the boundary, above zero for good texts."""
        out = []
        for found in indicators(texts):
            scaled = self.ratios[found]
            length = np.sqrt(scaled @ scaled) or 1.0
            out.append(float(scaled @ self.weights[found]) / length + self.bias)
        return np.array(out, np.float64)


def fit_linear(sets: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, seed: int = 0) -> QualityModel:
    """Dual coordinate descent for the hinge loss, on scaled indicators of length one."""
    values = [ratios[s] / (np.linalg.norm(ratios[s]) or 1.0) for s in sets]
    signs = np.where(labels == 1, 1.0, -1.0)
    weights, bias, alpha = np.zeros(len(ratios)), 0.0, np.zeros(len(sets))
    order = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        for i in order.permutation(len(sets)):
            slack = signs[i] * (values[i] @ weights[sets[i]] + bias) - 1.0
            new = min(max(alpha[i] - slack / (values[i] @ values[i] + 1.0), 0.0), COST)
            if new != alpha[i]:
                step = (new - alpha[i]) * signs[i]
                weights[sets[i]] += step * values[i]
                bias += step
                alpha[i] = new
    return QualityModel(ratios.astype(np.float32), weights.astype(np.float32), bias)


def log_count_ratios(sets: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """How much likelier each feature is in good texts than in bad ones, as a logarithm."""
    held = np.full((2, FEATURES), SMOOTHING)
    for label in (0, 1):
        of_class = [s for s, x in zip(sets, labels) if x == label]
        held[label] += np.bincount(np.concatenate(of_class), minlength=FEATURES)
    held /= held.sum(axis=1, keepdims=True)
    return np.log(held[1] / held[0])


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, label), label 1 for good and 0 for bad.

    The examples are chosen from the labels alone, at most
    ``EXAMPLES_PER_CLASS`` ids of each class, so their ids can be sent to every
    task and no text is moved. Rows with other labels or null ids, and null
    texts, are left out; of several texts under one id, one counts. Without
    examples of both classes every text gets the score 0.5.
    """
    usable = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("int").alias("label")).filter("doc_id is not null").distinct()
    of_class = lambda k: usable.filter(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES_PER_CLASS)
    chosen = F.broadcast(of_class(0).unionByName(of_class(1)))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).filter("text is not null")
    listed = texts.join(chosen, "doc_id").mapInArrow(_listed, "doc_id long, label int, features array<int>")
    sample = listed.groupBy("doc_id", "label").agg(F.max("features").alias("features")).orderBy("doc_id", "label").toArrow()
    sets, classes = [np.array(x, np.int64) for x in sample["features"].to_pylist()], sample["label"].to_numpy()
    if len(set(classes.tolist())) < 2:
        return QualityModel(np.zeros(FEATURES, np.float32), np.zeros(FEATURES, np.float32), 0.0)
    return fit_linear(sets, classes, log_count_ratios(sets, classes))


def scored(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every document, 0 to 1, above 0.5 for good ones.

    Null and empty texts have no features and get the score of the bias alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            scores = 1.0 / (1.0 + np.exp(-4.0 * model.margins(batch.column("text"))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return chosen.mapInArrow(run, "doc_id long, score double")
