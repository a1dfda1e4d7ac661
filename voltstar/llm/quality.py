"""Scoring document quality from passages, by attention.

A document is a bag of passages, and only the document has a label. Every
passage is encoded by its characters and repetitions; a gated attention layer,
learned from the document labels, decides how much each passage counts; and
the weighted mean of the encoded passages gives the score. So one page of junk
in a long text is seen without any passage having been labelled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltstar.llm.labelled import is_held_out, training_sample
from voltstar.llm.words import pieces, words_of
from voltstar.sources.tables import read_table

PASSAGE_WORDS = 64
#: Labelled documents to fit on, at most; the fit runs in one process.
MOST_LABELLED = 4_000
HIDDEN = 16
STEPS = 300

#: Each ASCII mark is a kind of its own; letters, digits, blanks and other
#: bytes are the first six kinds.
_KIND = np.full(256, 5, dtype=np.int64)
_KIND[ord("a"):ord("z") + 1] = 0
_KIND[ord("A"):ord("Z") + 1] = 1
_KIND[ord("0"):ord("9") + 1] = 2
_KIND[[0x20, 0x09, 0x0B, 0x0C, 0x0D]] = 3
_KIND[0x0A] = 4
_MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_KIND[[*_MARKS]] = np.arange(6, 6 + len(_MARKS))
_KINDS = 6 + len(_MARKS)


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of each passage, and n + 1 offsets by text. A text without
    words is one passage of zeros."""
    words = words_of(texts)
    count = np.diff(words.first)
    passages = np.maximum(1, -(-count // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(passages)])
    rows, total = words.rows, first[-1]
    own = first[rows] + (np.arange(len(rows)) - words.first[rows]) // PASSAGE_WORDS
    size = np.bincount(own, minlength=total)
    starts = np.flatnonzero(np.diff(own, prepend=-1))
    marks = np.zeros((total, _KINDS))
    if len(starts):
        ends = np.append(words.start[starts[1:]], len(words.data))
        byte_passage = np.repeat(own[starts], ends - words.start[starts])
        kinds = _KIND[words.data[words.start[starts[0]]:]]
        marks = np.bincount(byte_passage * _KINDS + kinds, minlength=total * _KINDS).reshape(total, _KINDS).astype(float)
    same = lambda gap: np.bincount(own[gap:][(words.hashes[gap:] == words.hashes[:-gap]) & (own[gap:] == own[:-gap])], minlength=total)
    length = np.bincount(own, weights=np.minimum(words.end - words.start, 100), minlength=total)
    per_word = np.column_stack([same(1), same(2), length]) / np.maximum(size, 1)[:, None]
    share = np.sqrt(marks / np.maximum(marks.sum(axis=1), 1)[:, None])
    return np.column_stack([share, per_word, size / PASSAGE_WORDS]), first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Gated attention over the passages of a document."""

    def __init__(self, features: np.ndarray, hidden: int = HIDDEN, seed: int = 3):
        rnd = np.random.default_rng(seed)
        self.center, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-3
        normal = lambda *shape: rnd.normal(0, 1 / np.sqrt(shape[0]), shape)
        self.weights = {"encode": normal(features.shape[1], hidden), "shift": np.zeros(hidden), "view": normal(hidden, hidden),
                        "gate": normal(hidden, hidden), "attend": normal(hidden), "score": normal(hidden), "constant": np.zeros(1)}

    def _forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w, start, size = self.weights, first[:-1], np.diff(first)
        h = np.tanh(x @ w["encode"] + w["shift"])
        view, gate = np.tanh(h @ w["view"]), _sigmoid(h @ w["gate"])
        raw = (view * gate) @ w["attend"]
        weight = np.exp(raw - np.repeat(np.maximum.reduceat(raw, start), size))
        weight /= np.repeat(np.add.reduceat(weight, start), size)
        mean = np.add.reduceat(weight[:, None] * h, start)
        return {"h": h, "view": view, "gate": gate, "weight": weight, "mean": mean,
                "p": _sigmoid(mean @ w["score"] + w["constant"])}

    def score(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self._forward((features - self.center) / self.scale, first)["p"] if len(first) > 1 else np.zeros(0)

    def gradients(self, x: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss; ``x`` is centred and scaled."""
        w, f, start, size = self.weights, self._forward(x, first), first[:-1], np.diff(first)
        error = (f["p"] - labels) / len(labels)
        to_mean = np.repeat(error[:, None] * w["score"], size, axis=0)
        to_weight = (to_mean * f["h"]).sum(axis=1)
        to_raw = f["weight"] * (to_weight - np.repeat(np.add.reduceat(f["weight"] * to_weight, start), size))
        both = to_raw[:, None] * w["attend"]
        to_view = both * f["gate"] * (1 - f["view"] ** 2)
        to_gate = both * f["view"] * f["gate"] * (1 - f["gate"])
        to_h = (f["weight"][:, None] * to_mean + to_view @ w["view"].T + to_gate @ w["gate"].T) * (1 - f["h"] ** 2)
        return {"encode": x.T @ to_h, "shift": to_h.sum(axis=0), "view": f["h"].T @ to_view, "gate": f["h"].T @ to_gate,
                "attend": (f["view"] * f["gate"]).T @ to_raw, "score": f["mean"].T @ error, "constant": error.sum(keepdims=True)}

    def fit(self, features: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = STEPS, rate: float = 0.02) -> None:
        """Adam on all documents at once."""
        x = (features - self.center) / self.scale
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            for k, g in self.gradients(x, first, labels).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                self.weights[k] = self.weights[k] - rate * (mean[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)


def score_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and ``quality_score`` (0 to 1, higher is better) of every row.

    Learns from rows of ``labels`` that are not held out. A null or empty text
    is scored as one empty passage. Without labelled documents every score is
    0.5. Repeated rows score alike; other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sample = training_sample(texts.withColumnRenamed("id", "doc_id"), labels, "quality", MOST_LABELLED)

    def encode(batches):
        for batch in pieces(batches, "text"):
            features, first = encode_passages(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [pa.array([features[a:b].astype(np.float32).tobytes() for a, b in zip(first, first[1:])], pa.binary()),
                 batch.column("label")], names=["features", "label"])

    rows = sample.mapInArrow(encode, "features binary, label int").collect()
    if not rows:
        return texts.select(F.col("id").alias(id_column), F.lit(0.5).alias("quality_score"))
    width = encode_passages(pa.array([""]))[0].shape[1]
    bags = [np.frombuffer(r["features"], np.float32).reshape(-1, width) for r in rows]
    features, first = np.concatenate(bags).astype(float), np.concatenate([[0], np.cumsum([len(b) for b in bags])])
    model = AttentionModel(features)
    model.fit(features, first, np.array([r["label"] for r in rows], dtype=float))

    def score(batches):
        for batch in pieces(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(model.score(*encode_passages(batch.column("text"))))],
                                             names=["id", "quality_score"])

    return texts.mapInArrow(score, f"id {texts.schema['id'].dataType.simpleString()}, quality_score double").withColumnRenamed("id", id_column)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its score; good from 0.3."""
    scored = score_quality(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
    return scored.select("doc_id", is_held_out().alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))
