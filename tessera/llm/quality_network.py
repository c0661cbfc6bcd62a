"""Document quality from a small convolutional network over bytes.

Learned filters slide over the bytes of the whole document. Their strongest
response is kept in each of many overlapping chunks; the mean over the chunks
tells what the text is like throughout, the maximum what occurs anywhere in it,
and both together give one probability. The network is plain numpy: it is
trained on the driver from a bounded sample and applied in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.samples import labelled_sample, sampled_ids
from tessera.session import read_table

WIDTH = 8  # bytes that a filter sees at once
STRIDE = 2
CHUNK = 128  # places of a filter in a chunk; neighbouring chunks share WIDTH - STRIDE bytes
DEPTH = 4  # numbers that stand for a byte
_BLOCK = 1024 * CHUNK


@dataclass
class QualityNetwork:
    """The learned parameters: byte vectors, filters with their offsets, and the output weights."""

    filters: int = 24
    seed: int = 3
    params: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self):
        if not self.params:
            draw = np.random.default_rng(self.seed).normal
            self.params = {
                "bytes": draw(0, 0.5, (256, DEPTH)),
                "filters": draw(0, 0.3, (WIDTH * DEPTH, self.filters)),
                "offsets": np.zeros(self.filters),
                "out": np.zeros(2 * self.filters),
                "bias": np.zeros(1),
            }
            self.params = {k: v.astype(np.float32) for k, v in self.params.items()}

    def _windows(self, data: np.ndarray) -> np.ndarray:
        flat = self.params["bytes"][data].ravel()
        return np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(flat, WIDTH * DEPTH)[:: STRIDE * DEPTH])

    def _chunks(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of each filter in each chunk, and the places that gave it."""
        responses = self._windows(data) @ self.params["filters"]
        places = np.arange(0, len(responses), CHUNK)
        best = np.stack([responses[p : p + CHUNK].argmax(axis=0) + p for p in places])
        return np.take_along_axis(responses, best, axis=0), best

    def score(self, text: str) -> float:
        """Probability that the text is good, from all of its bytes, a block at a time."""
        data = _bytes(text)
        total, most, count = np.zeros(self.filters), np.zeros(self.filters, dtype=np.float32), 0
        for at in range(0, len(data) - WIDTH + 1, _BLOCK * STRIDE):
            responses = self._windows(data[at : at + _BLOCK * STRIDE + WIDTH - STRIDE]) @ self.params["filters"]
            pooled = np.maximum(np.maximum.reduceat(responses, np.arange(0, len(responses), CHUNK)) + self.params["offsets"], 0)
            total, most, count = total + pooled.sum(axis=0), np.maximum(most, pooled.max(axis=0)), count + len(pooled)
        return float(_sigmoid(np.concatenate((total / count, most)) @ self.params["out"] + self.params["bias"][0]))

    def gradient(self, text: str, label: int) -> dict[str, np.ndarray]:
        """Gradient of the log loss for one labelled text; only the places that won a chunk take part."""
        data, p = _bytes(text), self.params
        raw, best = self._chunks(data)
        pooled = np.maximum(raw + p["offsets"], 0)
        features = np.concatenate((pooled.mean(axis=0), pooled.max(axis=0)))
        error = _sigmoid(features @ p["out"] + p["bias"][0]) - label
        back = np.tile(error * p["out"][: self.filters] / len(pooled), (len(pooled), 1))
        back[pooled.argmax(axis=0), np.arange(self.filters)] += error * p["out"][self.filters :]
        back *= pooled > 0
        seen = data[best[..., None] * STRIDE + np.arange(WIDTH)]  # chunk, filter, byte
        vectors = p["bytes"][seen].reshape(len(back), self.filters, -1)
        to_bytes = (back[..., None] * p["filters"].T).reshape(-1, DEPTH)
        at = seen.ravel()
        return {
            "bytes": np.stack([np.bincount(at, to_bytes[:, d], 256) for d in range(DEPTH)], axis=1),
            "filters": np.einsum("cf,cfw->wf", back, vectors),
            "offsets": back.sum(axis=0),
            "out": error * features,
            "bias": np.array([error]),
        }

    def fit(self, texts: list[str], labels: list[int], steps: int = 700, batch: int = 16, rate: float = 0.01) -> None:
        """Train with Adam, going over the given texts as often as ``steps`` batches take."""
        order = np.random.default_rng(self.seed)
        first = {k: np.zeros_like(v) for k, v in self.params.items()}
        second = {k: np.zeros_like(v) for k, v in self.params.items()}
        turns = np.concatenate([order.permutation(len(texts)) for _ in range(steps * batch // max(len(texts), 1) + 1)])
        for step in range(1, steps + 1 if texts else 1):
            found = [self.gradient(texts[i], labels[i]) for i in turns[(step - 1) * batch : step * batch]]
            for k in self.params:
                g = sum(x[k] for x in found).astype(np.float32) / len(found)
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                change = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)
                self.params[k] -= (rate * (1 - step / (steps + 1)) * change).astype(np.float32)


def _bytes(text: str) -> np.ndarray:
    """The text's bytes, with zeros added until a filter's last place ends where they end."""
    data = text.encode("utf-8", "surrogatepass").ljust(WIDTH, b"\0")
    return np.frombuffer(data + bytes((WIDTH - len(data)) % STRIDE), dtype=np.uint8)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(docs: DataFrame, rows_per_label: int = 1500, longest: int = 50_000) -> QualityNetwork:
    """A network learnt from ``docs`` (text, quality 0 or 1), at most ``rows_per_label`` texts of each label.

    Texts of more than ``longest`` characters are not learnt from, which
    bounds the driver's memory and time; they are scored like any other.
    """
    network = QualityNetwork()
    sample = labelled_sample(docs, "quality", rows_per_label, longest)
    network.fit([row["text"] for row in sample], [row["quality"] for row in sample])
    return network


def quality(text: Column, network: QualityNetwork) -> Column:
    """Score from 0 to 1 of a text column; a null text counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([round(network.score(t or ""), 6) for t in texts], dtype="float64")

    return score(text)


def quality_of_documents(spark: SparkSession, folder: str, rows_per_label: int = 1500) -> DataFrame:
    """Quality score of every document of ``folder``, learnt without the quarter that is held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = sampled_ids(read_table(spark, folder, "labels").where(~held_out), "quality", rows_per_label)
    network = train(docs.join(F.broadcast(labels), "doc_id"), rows_per_label)  # at most rows_per_label rows per label
    scored = docs.select("doc_id", held_out.alias("held_out"), quality(F.col("text"), network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
