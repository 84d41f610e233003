"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads UTF-8 bytes forwards and backwards and labels every position of a
text with a language. A document's probabilities are the mean over its positions. It
is trained in numpy by backpropagation through time on a bounded sample, and applied
inside Spark tasks to windows of all texts at once, so no text is cut short and memory
does not grow with text length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from radiolog.llm import words as W
from radiolog.llm.scratch import read_corpus_table

#: Bytes that the network reads at a time. Windows are independent of each other.
WINDOW = 48
#: Size of the state in each direction.
STATE = 10
#: Labelled documents per language that training uses at most, those with the smallest
#: hashes, and the windows taken from each of them.
DOCUMENTS_PER_LANGUAGE = 400
WINDOWS_PER_DOCUMENT = 6
UNKNOWN = "und"
_ONE_HOT = np.eye(256, dtype=np.float32)


@dataclass
class ByteLanguageModel:
    languages: list[str]
    #: For each direction: input weights by byte (256 x 3 state), recurrent weights
    #: (state x 3 state); then the output weights (2 state x languages) and their bias.
    inputs: list[np.ndarray]
    recurrent: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray


def _gates(x: np.ndarray, h: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, ...]:
    """One step: keep gate, read gate, recurrent part of the candidate, and candidate."""
    n = h.shape[1]
    hu = h @ u
    gates = np.tanh((x[:, : 2 * n] + hu[:, : 2 * n]) * 0.5) * 0.5 + 0.5
    keep, read, past = gates[:, :n], gates[:, n:], hu[:, 2 * n :]
    return keep, read, past, np.tanh(x[:, 2 * n :] + read * past)


def _states(windows: np.ndarray, inputs: np.ndarray, u: np.ndarray, steps: range, trace: list | None = None) -> np.ndarray:
    """States at every position of ``windows`` (position x window), read in the order of
    ``steps``."""
    h = np.zeros((windows.shape[1], u.shape[0]), dtype=np.float32)
    out = np.empty((windows.shape[0], *h.shape), dtype=np.float32)
    for t in steps:
        keep, read, past, new = _gates(inputs[windows[t]], h, u)
        if trace is not None:
            trace.append((t, h, keep, read, past, new))
        h = new + keep * (h - new)
        out[t] = h
    return out


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(axis=-1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=-1, keepdims=True))


def train(texts: list[bytes], labels: list[str], steps: int = 400, batch: int = 128, seed: int = 7) -> ByteLanguageModel:
    """Fit a network on windows spread over the given texts, by Adam on the mean
    cross-entropy of all positions. Languages are those in ``labels``."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    rows, targets = [], []
    for text, label in zip(texts, labels):
        last = max(0, len(text) - WINDOW)
        for start in np.unique(np.linspace(0, last, WINDOWS_PER_DOCUMENT).astype(int)):
            rows.append(np.frombuffer(text[start : start + WINDOW].ljust(WINDOW, b"\0"), dtype=np.uint8))
            targets.append(languages.index(label))
    k = len(languages)
    model = ByteLanguageModel(
        languages,
        [rng.normal(0, 0.3, (256, 3 * STATE)).astype(np.float32) for _ in range(2)],
        [rng.normal(0, 0.3, (STATE, 3 * STATE)).astype(np.float32) for _ in range(2)],
        np.zeros((2 * STATE, k), dtype=np.float32),
        np.zeros(k, dtype=np.float32),
    )
    for inputs in model.inputs:
        inputs[0, :STATE] = 20.0  # byte 0 is padding: the keep gate stays open and the state as it is
    if k < 2:
        return model
    windows, targets = np.stack(rows), np.array(targets)
    weights = [*model.inputs, *model.recurrent, model.output, model.bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    orders = (range(WINDOW), range(WINDOW - 1, -1, -1))
    share = np.bincount(targets, minlength=k)
    chance = (1 / share[targets]) / (1 / share[targets]).sum()
    for step in range(1, steps + 1):
        pick = rng.choice(len(windows), batch, p=chance)
        x, y = windows[pick].T, targets[pick]
        traces: list[list] = [[], []]
        h = np.concatenate([_states(x, model.inputs[d], model.recurrent[d], orders[d], traces[d]) for d in (0, 1)], axis=2)
        error = np.exp(_log_softmax(h @ model.output + model.bias))
        error[:, np.arange(batch), y] -= 1
        error /= error.shape[0] * batch
        back = error @ model.output.T
        gradients = [np.zeros_like(w) for w in weights]
        gradients[4] = np.tensordot(h, error, axes=([0, 1], [0, 1]))
        gradients[5] = error.sum(axis=(0, 1))
        for d in (0, 1):
            u, dh = model.recurrent[d], np.zeros((batch, STATE), dtype=np.float32)
            for t, before, keep, read, past, new in reversed(traces[d]):
                dh = dh + back[t, :, d * STATE : (d + 1) * STATE]
                d_new = dh * (1 - keep) * (1 - new * new)
                d_keep = dh * (before - new) * keep * (1 - keep)
                d_read = d_new * past * read * (1 - read)
                d_u = np.concatenate([d_keep, d_read, d_new * read], axis=1)
                gradients[d] += _ONE_HOT[x[t]].T @ np.concatenate([d_keep, d_read, d_new], axis=1)
                gradients[2 + d] += before.T @ d_u
                dh = dh * keep + d_u @ u.T
        rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, (m, v) in zip(weights, gradients, moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def position_scores(model: ByteLanguageModel, windows: np.ndarray) -> np.ndarray:
    """Probability of each language at each position of ``windows`` (window x position)."""
    x = np.ascontiguousarray(windows.T)
    forward = _states(x, model.inputs[0], model.recurrent[0], range(len(x)))
    backward = _states(x, model.inputs[1], model.recurrent[1], range(len(x) - 1, -1, -1))
    n = model.output.shape[0] // 2
    scores = forward @ model.output[:n] + backward @ model.output[n:] + model.bias
    scores = np.exp(scores - scores.max(axis=2, keepdims=True))
    return (scores / scores.sum(axis=2, keepdims=True)).transpose(1, 0, 2)


def document_scores(model: ByteLanguageModel, data: np.ndarray, offsets: np.ndarray, at_once: int = 2048) -> np.ndarray:
    """Mean probability of each language over all positions of each text."""
    counts = -(-np.diff(offsets) // WINDOW)
    first = np.concatenate([[0], np.cumsum(counts)])
    row = np.repeat(np.arange(len(counts)), counts)
    start = offsets[row] + (np.arange(len(row)) - first[row]) * WINDOW
    padded = np.concatenate([data, np.zeros(WINDOW, dtype=np.uint8)])
    totals = np.zeros((len(counts), len(model.languages)))
    for a in range(0, len(row), at_once):
        begin, own = start[a : a + at_once], row[a : a + at_once]
        inside = begin[:, None] + np.arange(WINDOW) < offsets[own + 1][:, None]
        windows = np.where(inside, padded[begin[:, None] + np.arange(WINDOW)], 0).astype(np.uint8)
        scores = np.einsum("wpl,wp->wl", position_scores(model, windows), inside.astype(np.float32))
        np.add.at(totals, own, scores)
    return totals / np.maximum(np.diff(offsets), 1)[:, None]


def predicted_languages(documents: DataFrame, model: ByteLanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, the mean probability of that
    language over the whole text.

    Texts that are null or have no letter, and all texts when the model knows no
    language, get ``und`` with score 0. Existing columns of these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            names, scores = [UNKNOWN] * len(batch), np.zeros(len(batch))
            letters = pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(zero_copy_only=False)
            data, offsets = W.text_bytes(texts)
            for a, b in W.blocks(data, offsets) if shared.value.languages else ():
                found = document_scores(shared.value, data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                for i in np.flatnonzero(letters[a:b]):
                    best = int(found[i].argmax())
                    names[a + i], scores[a + i] = shared.value.languages[best], min(1.0, float(found[i, best]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names), pa.array(scores)], schema=_with(batch.schema))

    def _with(schema: pa.Schema) -> pa.Schema:
        return schema.append(pa.field("lang_pred", pa.string())).append(pa.field("score", pa.float64()))

    documents = documents.drop("lang_pred", "score")
    kind = StructType([*documents.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return documents.mapInArrow(run, kind)


def fit(labelled: DataFrame) -> ByteLanguageModel:
    """Train on ``text`` and ``lang`` of ``labelled``; rows where either is null or the
    text is blank are left out. Only windows spread over the whole of each training text are
    sent to the driver, from at most ``DOCUMENTS_PER_LANGUAGE`` texts for each language."""
    last = f"greatest(0, octet_length(text) - {WINDOW})"
    starts = f"array_distinct(transform(sequence(0L, {WINDOWS_PER_DOCUMENT - 1}L), i -> i * {last} div {WINDOWS_PER_DOCUMENT - 1}))"
    windows = F.expr(f"transform({starts}, at -> substring(cast(text as binary), cast(at as int) + 1, {WINDOW}))")
    rows = labelled.filter("lang is not null and trim(text) <> ''").select("lang", F.xxhash64("text").alias("order"), windows.alias("windows"))
    order = F.col("order")
    chosen = (
        rows.withColumn("slot", F.pmod(order, F.lit(DOCUMENTS_PER_LANGUAGE)))
        .groupBy("lang", "slot")
        .agg(F.min_by("windows", F.struct(order, "windows")).alias("windows"))
        .orderBy("lang", "slot")
        .collect()
    )
    return train([bytes(w) for r in chosen for w in r.windows], [r.lang for r in chosen for _ in r.windows])


def held_out():
    """One document in four, by a checksum of its id, is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document of a data root."""
    documents = read_corpus_table(spark, root, "documents")
    model = fit(documents.filter(~held_out()))
    texts = documents.select("doc_id", "text")
    return predicted_languages(texts, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
