"""Quality classifier: random-indexing word vectors, pooled and scored by a small network.

Every word has a fixed sparse random vector. A word's own vector is the sum of those of
its neighbours in labelled texts. The vectors of a text's words are averaged, and so are
the vectors of their shapes (case, digits, punctuation, a repeat of the word before).
A two-layer network scores the averages; a temperature, fitted on texts kept back from
training, turns its output into a probability.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.llm.common import text_or_empty, written

WORDS = 1 << 14
SHAPES = 1 << 10
REPEAT = 0  # the shape of a word that repeats the one before
DIMENSIONS = 32
NEIGHBOURS = 2
MAX_TRAINING_ROWS = 6000
HIDDEN = 32
STEPS = 1500
CACHED_WORDS = 300_000
BATCH_WORDS = 100_000
_LETTERS = re.compile(r"[^\W\d_]+")
_DIGITS = re.compile(r"\d+")


class _Rows(dict):
    """Row of a word's vector and of its shape's, as one number."""

    def __missing__(self, word: str) -> int:
        shape = _DIGITS.sub("0", _LETTERS.sub(
            lambda m: "A" if m[0].isupper() and len(m[0]) > 1 else "Aa" if m[0][0].isupper() else "a", word))
        row = zlib.crc32(word.lower().encode()) % WORDS * SHAPES + 1 + zlib.crc32(shape[:20].encode()) % (SHAPES - 1)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = row
        return row


def _word_rows(text: str, rows: _Rows) -> np.ndarray:
    """For each word of a text, the rows of the word and of its shape."""
    words = text.split()
    found = np.fromiter(map(rows.__getitem__, words), np.int64, len(words))
    word, shape = found // SHAPES, found % SHAPES
    shape[1:][found[1:] == found[:-1]] = REPEAT
    return np.stack([word, WORDS + shape])


def _random_vectors() -> np.ndarray:
    """A sparse vector of 1, -1 and mostly 0 for each row."""
    return np.random.default_rng(11).choice(
        np.array([-1, 0, 1], np.float32), (WORDS + SHAPES, DIMENSIONS), p=[0.1, 0.8, 0.1])


def _context_sums(texts: Iterable[str]) -> np.ndarray:
    """Sum of the random vectors of each row's neighbours over the texts."""
    index, rows = _random_vectors(), _Rows()
    sums = np.zeros_like(index)
    for text in texts:
        word, shape = _word_rows(text, rows)
        own = index[word] + index[shape]
        near = np.zeros_like(own)
        for k in range(1, NEIGHBOURS + 1):
            near[k:] += own[:-k]
            near[:-k] += own[k:]
        np.add.at(sums, word, near)
        np.add.at(sums, shape, near)
    return sums


@dataclass
class QualityModel:
    """Word vectors, the network's weights and the temperature."""

    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def features(self, texts: list[str], rows: _Rows) -> np.ndarray:
        """Average word vector and average shape vector of each text (0 without words)."""
        pooled = np.zeros((len(texts), 2 * DIMENSIONS), np.float32)
        for i, text in enumerate(texts):
            found = _word_rows(text, rows)
            for at in range(0, found.shape[1], BATCH_WORDS):
                pooled[i] += self.vectors[found[:, at:at + BATCH_WORDS]].sum(axis=1).ravel()
            pooled[i] /= max(1, found.shape[1])
        return pooled

    def outputs(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((features - self.mean) / self.scale @ w1 + b1) @ w2 + b2

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.outputs(features).astype(np.float64) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _log_loss(outputs: np.ndarray, labels: np.ndarray) -> float:
    p = np.clip(_sigmoid(outputs), 1e-9, 1 - 1e-9)
    return float(-np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p)))


def _trained(model: QualityModel, features: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Fits the network by Adam on four fifths of the rows, the temperature on the rest."""
    rng = np.random.default_rng(5)
    kept_back = np.arange(len(labels)) % 5 == 4
    x, y = features[~kept_back], labels[~kept_back]
    model.mean, model.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = (x - model.mean) / model.scale
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
              rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for step in range(1, STEPS + 1):
        at = rng.integers(0, len(y), min(len(y), 256))
        hidden = np.tanh(x[at] @ layers[0] + layers[1])
        error = (_sigmoid(hidden @ layers[2] + layers[3]) - y[at]) / len(at)
        back = np.outer(error, layers[2]) * (1 - hidden ** 2)
        slopes = [x[at].T @ back + 1e-4 * layers[0], back.sum(axis=0), hidden.T @ error + 1e-4 * layers[2],
                  error.sum(keepdims=True)]
        for w, g, m, v in zip(layers, slopes, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= 0.005 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    model.layers = layers
    if kept_back.any():
        outputs = model.outputs(features[kept_back])
        model.temperature = min(np.geomspace(0.5, 10, 40), key=lambda t: _log_loss(outputs / t, labels[kept_back]))
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Fits the classifier on at most ``max_rows`` labelled texts, chosen by a hash of their ids.

    ``labels`` holds ids and labels 0 or 1; rows with a null are left out. Without any
    labelled text, every score is 0.5.
    """
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
              .where("id is not null and label is not null").groupBy("id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(max_rows))
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    sample = written(texts.join(F.broadcast(chosen), "id"), "quality-sample")

    def summed(batches):
        total = _context_sums(text for batch in batches for text in batch["text"])
        yield pd.DataFrame({"sums": [total.tobytes()]})

    vectors = np.zeros((WORDS + SHAPES, DIMENSIONS), np.float32)
    for part in sample.coalesce(8).mapInPandas(summed, "sums binary").toLocalIterator():
        vectors += np.frombuffer(part["sums"], np.float32).reshape(vectors.shape)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-6
    model = QualityModel(vectors, np.zeros(1), np.ones(1), [np.zeros((2 * DIMENSIONS, 1)), np.zeros(1), np.zeros(1),
                                                            np.zeros(1)])

    def described(batches):
        rows = _Rows()
        for batch in batches:
            features = model.features(list(batch["text"]), rows)
            yield pd.DataFrame({"id": batch["id"].astype(str), "label": batch["label"], "features": list(features)})

    rows = sample.mapInPandas(described, "id string, label double, features array<float>").toPandas()
    if rows.empty:
        return model
    rows = rows.sort_values("id", key=lambda ids: ids.map(lambda i: zlib.crc32(i.encode())))
    return _trained(model, np.stack(rows["features"]).astype(np.float64), rows["label"].to_numpy())


def quality_score(text: Column, model: QualityModel, spark) -> Column:
    """Probability from 0 to 1 that a text is good. A null text scores as an empty one."""
    shared = spark.sparkContext.broadcast(model)  # a fixed 2 MB

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        rows = _Rows()
        for texts in batches:
            yield pd.Series(shared.value.probabilities(shared.value.features(list(texts), rows)))

    return score(text)


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Adds ``score`` to the documents, by a classifier fitted on the labelled ones."""
    model = fit_quality(docs, labels, id_col, text_col)
    return docs.withColumn("score", quality_score(text_or_empty(text_col), model, docs.sparkSession))
