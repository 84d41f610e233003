"""Document quality by a generalised additive model with pairwise interactions.

Every text is described by a few measures of its characters and words. Boosting goes round
the measures in turn and fits a shallow tree to one of them at a time, so the model stays a
sum of one lookup table for each measure, and for the pairs that explain most of the rest one
table for each pair. Scoring is adding up table entries for whole batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolog.llm import words as W
from radiolog.llm.byte_language import held_out
from radiolog.llm.scratch import read_corpus_table

#: Labelled documents that training uses at most: those with the smallest hashes.
TRAINING_ROWS = 20_000
#: Score from which a document is predicted to be good.
GOOD = 0.7
BINS = 32
PAIRS = 6

_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "sentence mark": b".,;:?",
    "exclamation": b"!",
    "bar": b"|",
    "symbol": b"#$%&*+<=>@[\\]^_`{}~/",
    "line end": b"\n",
    "white space": b" \t\r\x0b\x0c\n",
    "beyond ASCII": bytes(range(128, 256)),
}
MEASURES = [f"share of {c}" for c in _CLASSES] + ["words", "word length", "distinct words", "commonest word", "repeated in place", "words a line"]
_TABLES = [np.isin(np.arange(256), np.frombuffer(c, dtype=np.uint8)) for c in _CLASSES.values()]


def measures(texts: pa.Array) -> np.ndarray:
    """One row of ``MEASURES`` for each text; null and empty texts are all zero."""
    data, offsets = W.text_bytes(texts)
    result = np.zeros((len(texts), len(MEASURES)))
    for a, b in W.blocks(data, offsets):
        block, ends = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        size = np.maximum(np.diff(ends), 1)
        for k, table in enumerate(_TABLES):
            sums = np.concatenate([[0], np.cumsum(table[block], dtype=np.int64)])
            result[a:b, k] = np.diff(sums[ends]) / size
        hashes, first = W.hashed_words(block, ends, W.NOT_SPACE)
        for i in range(b - a):
            own = hashes[first[i] : first[i + 1]]
            if len(own):
                n, ordered = len(own), np.sort(own)
                runs = np.diff(np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]])))
                letters = size[i] * (1 - result[a + i, 7])
                lines = 1 + result[a + i, 6] * size[i]
                repeated = np.count_nonzero(own[1:] == own[:-1]) / n
                result[a + i, len(_TABLES) :] = np.log(n), letters / n, len(runs) / n, runs.max() / n, repeated, n / lines
    return result


@dataclass
class AdditiveModel:
    intercept: float
    #: Upper borders of the bins of each measure, and its table of contributions.
    borders: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of a good text for each row of measures."""
        bins = [np.searchsorted(b, x[:, k]) for k, b in enumerate(self.borders)]
        total = np.full(len(x), self.intercept)
        for own, table in zip(bins, self.tables):
            total += table[own]
        for (i, j), table in self.pairs.items():
            total += table[bins[i], bins[j]]
        return 1 / (1 + np.exp(-total))


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + 1.0)


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Values by bin of a tree of at most ``depth`` levels on bin sums."""
    value = np.full(len(gradient), _leaf(gradient.sum(), weight.sum()))
    if depth == 0 or len(gradient) < 2:
        return value
    g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    gain = g * _leaf(g, w) + (gradient.sum() - g) * _leaf(gradient.sum() - g, weight.sum() - w)
    gain[(w < 0.5) | (weight.sum() - w < 0.5)] = -np.inf
    cut = int(gain.argmax()) + 1
    if gain[cut - 1] <= gradient.sum() * value[0] + 1e-12:
        return value
    return np.concatenate([_shallow_tree(gradient[:cut], weight[:cut], depth - 1), _shallow_tree(gradient[cut:], weight[cut:], depth - 1)])


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree that cuts a pair's table once each way, and its gain."""
    g, w = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    parts = []
    for s in (g, w):
        low = s[:-1, :-1]
        parts.append((low, s[:-1, -1:] - low, s[-1:, :-1] - low, s[-1, -1] - s[:-1, -1:] - s[-1:, :-1] + low))
    gain = sum(a * _leaf(a, b) for a, b in zip(*parts))
    if not gain.size:
        return 0.0, np.zeros_like(gradient)
    i, j = np.unravel_index(int(gain.argmax()), gain.shape)
    value = np.empty_like(gradient)
    corners = [_leaf(a[i, j], b[i, j]) for a, b in zip(*parts)]
    value[: i + 1, : j + 1], value[: i + 1, j + 1 :], value[i + 1 :, : j + 1], value[i + 1 :, j + 1 :] = corners
    return float(gain[i, j]), value


def train(x: np.ndarray, y: np.ndarray, rounds: int = 120, rate: float = 0.15) -> AdditiveModel:
    """Fit by cyclic boosting of the log-likelihood. Without rows every text scores one
    half; with one class only, its smoothed share."""
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    if len(np.unique(y)) < 2:
        return model
    for k in range(x.shape[1]):
        model.borders.append(np.unique(np.quantile(x[:, k], np.linspace(0, 1, BINS + 1)[1:-1])))
        model.tables.append(np.zeros(len(model.borders[-1]) + 1))
    bins = [np.searchsorted(b, x[:, k]) for k, b in enumerate(model.borders)]
    total = np.full(len(y), model.intercept)

    def sums(index: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(index, y - p, size), np.bincount(index, p * (1 - p), size)

    for _ in range(rounds):
        for k, table in enumerate(model.tables):
            step = rate * _shallow_tree(*sums(bins[k], len(table)))
            table += step
            total += step[bins[k]]
    flat = {}
    for i in range(len(bins)):
        for j in range(i + 1, len(bins)):
            shape = (len(model.tables[i]), len(model.tables[j]))
            flat[i, j] = bins[i] * shape[1] + bins[j], shape
    gains = {p: _quadrants(*(s.reshape(shape) for s in sums(index, shape[0] * shape[1])))[0] for p, (index, shape) in flat.items()}
    for p in sorted(gains, key=gains.get, reverse=True)[:PAIRS]:
        model.pairs[p] = np.zeros(flat[p][1])
    for _ in range(rounds // 4):
        for p, table in model.pairs.items():
            index, shape = flat[p]
            step = rate * _quadrants(*(s.reshape(shape) for s in sums(index, table.size)))[1]
            table += step
            total += step.ravel()[index]
    return model


def _measured(documents: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(measures(batch.column(1))), pa.list_(pa.float64()))], ["quality", "x"])

    return documents.selectExpr("cast(quality as int) quality", "cast(text as string) text").mapInArrow(run, "quality int, x array<double>")


def fit(documents: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Train on the texts of ``documents`` with a ``quality`` of 0 or 1 in ``labels``; at
    most ``TRAINING_ROWS`` of them come to the driver, as measures, not as texts."""
    chosen = labels.filter("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "quality").limit(TRAINING_ROWS)
    rows = _measured(documents.join(F.broadcast(chosen), "doc_id")).collect()
    return train(np.array([r.x for r in rows]).reshape(-1, len(MEASURES)), np.array([r.quality for r in rows], dtype=float))


def scored(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id, score, predicted`` of every row. Null and empty texts are scored like a
    text without characters."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = shared.value.score(measures(batch.column(1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score), pa.array((score >= GOOD).astype(np.int32))], ["doc_id", "score", "predicted"]
            )

    rows = documents.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    return rows.mapInArrow(run, "doc_id long, score double, predicted int")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document of a data root, learned from its labels."""
    documents, labels = read_corpus_table(spark, root, "documents"), read_corpus_table(spark, root, "labels")
    model = fit(documents.select("doc_id", "text"), labels.filter(~held_out()))
    return scored(documents, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
