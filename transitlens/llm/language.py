"""Language identification by a bidirectional gated recurrent network over bytes.

The network labels every byte of a text with language probabilities, and a document
gets their mean.  Texts are cut into windows that the network reads all at once, so a
long text costs memory by the window, and every byte counts.  Training runs backpropagation
through time on a bounded sample of labelled slices.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from transitlens.llm.worker import rows_by_size

WINDOW = 64
HIDDEN = 8
# the sample that a model is fitted on: slices per language, and characters per slice
SLICES = 1000
SLICE_CHARS = 256
UNKNOWN = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


class ByteNetwork:
    """Two gated recurrent layers, one per reading direction, and a softmax at each byte."""

    def __init__(self, labels: list[str], hidden: int = HIDDEN, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.labels, self.hidden = labels, hidden
        self.weights = {}
        for side in ("forth", "back"):
            self.weights[f"{side}_in"] = draw.normal(0, 0.3, (256, 3 * hidden)).astype(np.float32)
            self.weights[f"{side}_state"] = draw.normal(0, hidden ** -0.5, (hidden, 3 * hidden)).astype(np.float32)
            self.weights[f"{side}_out"] = draw.normal(0, 0.3, (hidden, len(labels))).astype(np.float32)
        self.weights["bias"] = np.zeros(len(labels), np.float32)

    def read(self, data: np.ndarray, side: str, keep: list | None = None) -> Iterator[tuple[int, np.ndarray]]:
        """States after each byte of all windows (columns of ``data``), in reading order."""
        size, steps = self.hidden, range(len(data))
        inputs, state = self.weights[f"{side}_in"], self.weights[f"{side}_state"]
        held = np.zeros((data.shape[1], size), np.float32)
        for at in steps if side == "forth" else reversed(steps):
            given = inputs[data[at]]
            past = held @ state
            gates = _sigmoid(given[:, :2 * size] + past[:, :2 * size])
            new = np.tanh(given[:, 2 * size:] + gates[:, size:] * past[:, 2 * size:])
            before, held = held, new + gates[:, :size] * (held - new)
            if keep is not None:
                keep.append((at, before, gates, new, past[:, 2 * size:]))
            yield at, held

    def probabilities(self, data: np.ndarray) -> np.ndarray:
        """Language probabilities of every byte; ``data`` is window length x windows."""
        scores = np.empty((*data.shape, len(self.labels)), np.float32)
        for at, held in self.read(data, "forth"):
            np.matmul(held, self.weights["forth_out"], out=scores[at])
        for at, held in self.read(data, "back"):
            scores[at] += held @ self.weights["back_out"]
        scores += self.weights["bias"]
        np.exp(np.minimum(scores, 60, out=scores), out=scores)
        scores /= scores.sum(-1, keepdims=True)
        return scores

    def gradients(self, data: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross entropy over all bytes and its gradient by every weight."""
        kept: dict[str, list] = {"forth": [], "back": []}
        states = {side: np.stack([h for _, h in sorted(self.read(data, side, kept[side]), key=lambda x: x[0])])
                  for side in kept}
        scores = self.weights["bias"] + sum(states[s] @ self.weights[f"{s}_out"] for s in states)
        scores = np.exp(scores - scores.max(-1, keepdims=True))
        scores /= scores.sum(-1, keepdims=True)
        rows = np.arange(data.shape[1])
        loss = float(-np.log(scores[:, rows, labels] + 1e-9).mean())
        scores[:, rows, labels] -= 1
        scores /= data.size
        slopes = {"bias": scores.sum((0, 1))}
        size = self.hidden
        for side, steps in kept.items():
            state = self.weights[f"{side}_state"]
            slopes[f"{side}_out"] = np.einsum("twh,twc->hc", states[side], scores)
            to_state = scores @ self.weights[f"{side}_out"].T
            given = np.zeros((256, 3 * size), np.float32)
            slopes[f"{side}_state"] = np.zeros_like(state)
            later = np.zeros((data.shape[1], size), np.float32)
            for at, before, gates, new, past in reversed(steps):
                later = later + to_state[at]
                keep, reset = gates[:, :size], gates[:, size:]
                to_new = later * (1 - keep) * (1 - new * new)
                to_keep = later * (before - new) * keep * (1 - keep)
                to_reset = to_new * past * reset * (1 - reset)
                to_past = np.concatenate([to_keep, to_reset, to_new * reset], axis=1)
                np.add.at(given, data[at], np.concatenate([to_keep, to_reset, to_new], axis=1))
                slopes[f"{side}_state"] += before.T @ to_past
                later = later * keep + to_past @ state.T
            slopes[f"{side}_in"] = given
        return loss, slopes

    def train(self, data: np.ndarray, labels: np.ndarray, steps: int = 350, batch: int = 256, seed: int = 7) -> float:
        """Adam over random batches of windows; returns the last loss."""
        draw = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        loss = 0.0
        for step in range(1, steps + 1):
            rows = draw.integers(0, data.shape[1], batch)
            loss, slopes = self.gradients(data[:, rows], labels[rows])
            rate = 0.02 * (1 - step / (steps + 1))
            for k, slope in slopes.items():
                slope = np.clip(slope, -1, 1)
                mean[k] += 0.1 * (slope - mean[k])
                square[k] += 0.01 * (slope * slope - square[k])
                self.weights[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)
        return loss


def windows(texts: list[bytes], size: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Bytes as (size, windows), ends filled with 0, and the first window of each text."""
    counts = np.array([-(-len(x) // size) for x in texts])
    data = b"".join(x.ljust(n * size, b"\0") for x, n in zip(texts, counts.tolist(), strict=True))
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(-1, size).T), np.cumsum(counts) - counts


def fit(docs: DataFrame, key: Column, text_column: str = "text", label_column: str = "lang",
        slices: int = SLICES) -> ByteNetwork:
    """A network fitted on at most ``slices`` slices per non-null label.

    ``key`` is a 64-bit hash of each row that picks the sample, the smallest first; a slice starts at a place that
    depends on it.  Languages count alike, however common they are.  Without any labelled
    text the network knows only ``und``.
    """
    text = F.col(text_column)
    start = F.when(F.length(text) > SLICE_CHARS, F.pmod(key, F.length(text) - SLICE_CHARS)).otherwise(0) + 1
    first = Window.partitionBy("label").orderBy("key", "slice")
    labelled = docs.where(F.col(label_column).isNotNull() & (F.length(text) > 0))
    # a common language sends only its smallest keys, about four times the slices it needs
    least = F.lit(True)
    for label, count in labelled.groupBy(label_column).count().collect():
        if count > 4 * slices:
            bound = int(2 ** 64 * (4 * slices / count)) - 2 ** 63
            least &= (F.col(label_column) != label) | (key < bound)
    rows = labelled.where(least) \
        .select(F.col(label_column).alias("label"), key.alias("key"),
                F.substring(text, start.cast("int"), F.lit(SLICE_CHARS)).alias("slice")) \
        .withColumn("place", F.row_number().over(first)).where(F.col("place") <= slices).collect()
    rows.sort(key=lambda r: (r["label"], r["place"]))
    labels = sorted({r["label"] for r in rows})
    network = ByteNetwork(labels or [UNKNOWN])
    if len(labels) > 1:
        data, starts = windows([r["slice"].encode() for r in rows])
        which = np.array([labels.index(r["label"]) for r in rows])
        owner = np.repeat(which, np.diff(np.r_[starts, data.shape[1]]))
        # every language has the same weight in the batches
        share = np.concatenate([np.resize(np.flatnonzero(owner == i), np.bincount(owner).max())
                                for i in range(len(labels))])
        network.train(data[:, share], owner[share])
    return network


def predict(docs: DataFrame, network: ByteNetwork, text_column: str = "text", label_column: str = "lang_pred",
            score_column: str = "score") -> DataFrame:
    """Adds ``lang_pred`` and ``score``, the mean probability of that language, to all columns.

    A text that is null or has no letter is ``und`` with score 0.  Columns that already have
    the name of a result are replaced.
    """
    docs = docs.drop(label_column, score_column)
    schema = docs.select("*").schema.add(label_column, StringType()).add(score_column, DoubleType())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows_by_size(batches, text_column, 1 << 17):
            texts = [(x or " ").encode() for x in batch.column(text_column).to_pylist()]
            data, starts = windows(texts)
            sums = np.empty((data.shape[1], len(network.labels)), np.float64)
            for at in range(0, data.shape[1], 2048):
                part = data[:, at:at + 2048]
                sums[at:at + 2048] = np.einsum("twc,tw->wc", network.probabilities(part), (part > 0).astype(np.float32))
            means = np.add.reduceat(sums, starts)
            means /= np.maximum(means.sum(1, keepdims=True), 1e-9)
            best = means.argmax(1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([network.labels[i] for i in best], pa.string()),
                 pa.array(np.minimum(means[np.arange(len(best)), best], 1.0))],
                names=[*batch.schema.names, label_column, score_column])

    has_letter = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    return docs.mapInArrow(run, schema) \
        .withColumn(label_column, F.when(has_letter, F.col(label_column)).otherwise(UNKNOWN)) \
        .withColumn(score_column, F.when(has_letter, F.col(score_column)).otherwise(0.0))
