"""Quality scores of documents from text statistics.

Random Fourier features turn a Gaussian kernel over the statistics into a
linear model. Its normal equations are sums over rows, so tasks add up their
own part and a matrix of fixed size is solved. Isotonic regression turns the
raw scores into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.storage import stored

#: Random Fourier features; the normal equations have this many rows and columns.
N_FEATURES = 256

#: Rows whose features are in memory at once.
FEATURE_ROWS = 1024

#: Score bins of the calibration.
N_BINS = 1024

_LETTER_GAPS = bytes(32 if i < 128 and not chr(i).isalnum() else i for i in range(256))
_KINDS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".,;:'\"()-?", "space": b" \t\n\r",
          "symbol": bytes(i for i in range(33, 127) if not chr(i).isalnum() and chr(i) not in ".,;:'\"()-?")}


def text_statistics(text: str) -> list[float]:
    """Shape, repetition and character mix of a text; all zero when it is empty."""
    data = text.encode()
    words = data.split()
    if not words:
        return [0.0] * 16
    n, total = len(words), len(data)
    counts = Counter(words)
    shares = [(total - len(data.translate(None, kind))) / total for kind in _KINDS.values()]
    bare = data.translate(_LETTER_GAPS).split()
    pairs = len(set(zip(words, words[1:]))) / max(1, n - 1)
    lines = [line for line in data.split(b"\n") if line.strip()]
    lengths = np.fromiter(map(len, words), float, n)
    same_next = sum(a == b for a, b in zip(words, words[1:])) / n
    shouted = sum(map(bytes.isupper, words)) / n
    marked = sum(not word[-1:].isalnum() and word[-1] < 128 for word in words) / n
    return [np.log1p(total) / 10, *(np.sqrt(share) for share in shares), len(counts) / n, pairs, same_next, shouted, marked,
            max(counts.values()) / n, min(lengths.mean(), 40) / 10, min(lengths.std(), 40) / 10, len(set(lines)) / len(lines),
            abs(len(bare) - n) / n if n else 0.0]


def with_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text_hash, stats`` of each row; null counts as empty text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "text_hash": batch["text_hash"],
                                "stats": [text_statistics(text) for text in batch["text"]]})

    text = F.coalesce(text_col, F.lit(""))
    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    return chosen.mapInPandas(run, "doc_id long, text_hash long, stats array<double>")


@dataclass
class QualityModel:
    """Fitted weights; a few thousand numbers whatever the corpus."""

    center: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    edges: np.ndarray
    levels: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        waves = np.cos((stats - self.center) / self.scale @ self.directions + self.phases)
        return np.hstack([waves * np.sqrt(2 / len(self.phases)), np.ones((len(stats), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        parts = [self.features(stats[at:at + FEATURE_ROWS]) @ self.weights for at in range(0, len(stats), FEATURE_ROWS)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Calibrated probability of label 1."""
        return np.interp(self.raw(stats), self.edges, self.levels)


def pool_adjacent(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest non-decreasing sequence to ``values``."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            b, a = blocks.pop(), blocks.pop()
            blocks.append([(a[0] * a[1] + b[0] * b[1]) / (a[1] + b[1]), a[1] + b[1], a[2] + b[2]])
    return np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


def _summed(rows: DataFrame, part_of, width: int) -> np.ndarray:
    """The sum over all rows of a matrix that ``part_of(stats, labels)`` gives for a batch."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            for at in range(0, len(batch), FEATURE_ROWS):
                rows = batch[at:at + FEATURE_ROWS]
                part = part_of(np.stack(rows["stats"]), rows["label"].to_numpy(float))
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"i": np.arange(len(total)), "row": list(total)})

    parts = rows.mapInPandas(run, "i int, row array<double>")
    summed = parts.groupBy("i").agg(F.array(*(F.sum(F.col("row")[j]) for j in range(width))).alias("row")) if width <= 40 else (
        parts.groupBy("i").applyInPandas(lambda own: pd.DataFrame({"i": own["i"][:1], "row": [np.sum(np.stack(own["row"]), axis=0)]}), "i int, row array<double>"))
    found = summed.orderBy("i").toPandas()
    return np.stack(found["row"]) if len(found) else np.zeros((0, width))


def fit(rows: DataFrame, seed: int = 7, ridge: float = 1e-3) -> QualityModel:
    """Fit on ``stats, label`` rows (label 0 or 1); without rows every score is one half.

    Each label weighs the same in the regression; the calibration restores how often each occurs.
    """
    n_stats = len(text_statistics(""))
    moments = _summed(rows, lambda x, y: np.stack([np.r_[x.sum(0), len(x)], np.r_[(x * x).sum(0), y.sum()]]), n_stats + 1)
    if not len(moments):
        return QualityModel(np.zeros(n_stats), np.ones(n_stats), np.zeros((n_stats, 1)), np.zeros(1), np.zeros(2), np.array([0.0, 1.0]), np.array([0.5, 0.5]))
    n, positive = moments[:, -1]
    center = moments[0, :-1] / n
    scale = np.sqrt(np.maximum(moments[1, :-1] / n - center ** 2, 1e-6))
    random = np.random.default_rng(seed)
    directions = random.normal(size=(n_stats, N_FEATURES)) / np.sqrt(n_stats)
    model = QualityModel(center, scale, directions, random.uniform(0, 2 * np.pi, N_FEATURES), np.zeros(N_FEATURES + 1), np.zeros(0), np.zeros(0))

    def equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        waves = model.features(x)
        weight = np.where(y > 0, n / max(positive, 1), n / max(n - positive, 1))[:, None]
        return (waves * weight).T @ np.hstack([waves, y[:, None]])

    sums = _summed(rows, equations, N_FEATURES + 2)
    weights = np.linalg.solve(sums[:, :-1] + ridge * n / N_FEATURES * np.eye(N_FEATURES + 1), sums[:, -1])
    model.weights = weights

    def histogram(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        bins = np.clip((model.raw(x) + 1) / 3 * N_BINS, 0, N_BINS - 1).astype(int)
        return np.stack([np.bincount(bins, minlength=N_BINS), np.bincount(bins, y, N_BINS)], axis=1).astype(float)

    counts = _summed(rows, histogram, 2)
    used = np.flatnonzero(counts[:, 0])
    model.edges = (used + 0.5) / N_BINS * 3 - 1
    # One row of each label in every bin keeps scores off 0 and 1.
    model.levels = pool_adjacent((counts[used, 1] + positive / n) / (counts[used, 0] + 1), counts[used, 0])
    return model


def score(stats: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, text_hash, score`` of each ``doc_id, text_hash, stats`` row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = model.score(np.stack(batch["stats"])) if len(batch) else []
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "text_hash": batch["text_hash"], "score": scores})

    return stats.mapInPandas(run, "doc_id long, text_hash long, score double")


#: Documents with a lower score are rejected.
KEEP_SCORE = 0.7


def _held_out() -> F.Column:
    """A quarter of the ids, by their checksum, never takes part in a fit."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_on_labels(stats: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the labelled documents that aren't held out; of repeated labels the larger holds."""
    known = labels.filter("quality in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("quality").alias("label"))
    return fit(stats.join(known.filter(~_held_out()), "doc_id").select("stats", "label"))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each row of ``docs``.

    Rows with a null id are scored, too, and count as not held out.
    """
    stats = stored(with_statistics(docs), "text-statistics")
    scored = score(stats, fit_on_labels(stats, labels))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that reach ``KEEP_SCORE``, with all their columns.

    Texts are read by Python once, for their statistics; the scores find their
    rows by id and hash of the text.
    """
    stats = stored(with_statistics(docs), "text-statistics")
    rejected = score(stats, fit_on_labels(stats, labels)).filter(F.col("score") < KEEP_SCORE).select(
        F.col("doc_id").alias("__gone"), F.col("text_hash").alias("__hash")).distinct()
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("__gone")) & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("__hash"))
    return docs.join(rejected, same, "left_anti")
