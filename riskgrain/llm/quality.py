"""A quality classifier for texts: linear support vectors on features scaled by naive Bayes ratios.

A text's features are the n-grams it has, however often. Each is scaled by the logarithm of how
much more frequent it is in good texts than in bad ones, and a linear hinge-loss model is fitted to
them by dual coordinate descent. A logistic curve over held-back margins turns its output into a
probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgrain.llm.storage import saved, text_or_empty

HASH_BITS = 16
BYTE_GRAMS = (2, 3, 4)
#: Features behind the hashed n-grams: so many equal words in a row, and one that every text has.
RUNS = (2, 3, 4, 6)
FEATURES = (1 << HASH_BITS) + len(RUNS) + 1


def features(text: str, seen: np.ndarray) -> np.ndarray:
    """The numbers of a text's features, ascending. ``seen`` is a scratch array of FEATURES times False."""
    data = text.encode("utf-8", "replace")
    codes = np.frombuffer(data, np.uint8).astype(np.uint32)
    for n in BYTE_GRAMS:
        if len(codes) >= n:
            gram = codes[: len(codes) - n + 1].copy()
            for i in range(1, n):
                gram |= codes[i : len(codes) - n + 1 + i] << np.uint32(8 * i)
            gram *= np.uint32(2654435761 + 2 * n)
            gram >>= np.uint32(32 - HASH_BITS)
            seen[gram] = True
    words = data.split()
    same = np.fromiter(map(eq, words, words[1:]), bool, max(len(words) - 1, 0))
    changes = np.flatnonzero(~np.concatenate([[False], same, [False]]))
    longest = int(np.diff(changes).max(initial=1)) if words else 0
    for i, run in enumerate(RUNS, 1 << HASH_BITS):
        seen[i] = longest >= run
    seen[-1] = True
    found = np.flatnonzero(seen)
    seen[found] = False
    return found.astype(np.int32)


@dataclass(frozen=True)
class Model:
    """Weights by feature, with the naive Bayes ratios multiplied in, and the logistic curve over margins."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    shift: float

    def score(self, found: np.ndarray) -> float:
        margin = self.weights[found].sum() / max(float(np.sqrt((self.ratios[found] ** 2).sum())), 1e-9)
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -500, 500))))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Per feature, the log of its share among good texts' features over that among bad ones'; counts start at one."""
    counts = np.ones((2, FEATURES))
    for found, label in zip(rows, good, strict=True):
        counts[int(label), found] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def fit_margins(rows: list[np.ndarray], good: np.ndarray, ratios: np.ndarray, cost: float, epochs: int) -> np.ndarray:
    """Weights of the hinge-loss model over unit-length scaled rows, by dual coordinate descent.

    The rarer class counts as much as the other one.
    """
    signs, order = np.where(good, 1.0, -1.0), np.random.default_rng(0)
    limits = cost * np.where(good, 0.5 / max(good.mean(), 1e-9), 0.5 / max(1 - good.mean(), 1e-9))
    scales = [1 / max(float(np.sqrt((ratios[f] ** 2).sum())), 1e-9) for f in rows]
    alphas, weights = np.zeros(len(rows)), np.zeros(FEATURES)
    for _ in range(epochs):
        moved = 0.0
        for i in order.permutation(len(rows)):
            values = ratios[rows[i]] * scales[i]
            slope = signs[i] * float(weights[rows[i]] @ values) - 1
            alpha = min(max(alphas[i] - slope, 0.0), limits[i])
            if (change := alpha - alphas[i]) != 0:
                weights[rows[i]] += change * signs[i] * values
                alphas[i], moved = alpha, max(moved, abs(change))
        if moved < 1e-3 * cost:
            break
    return weights


def fit_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that best gives the labels, by Newton steps on smoothed targets."""
    n1, n0 = int(good.sum()), int((~good).sum())
    target = np.where(good, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x, beta = np.stack([margins, np.ones(len(margins))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (target - p) - 1e-6 * beta)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def fit(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, epochs: int = 20) -> Model:
    """A model of the rows' labels; every fifth row is held back for the logistic curve.

    With labels of one class only, every text gets about the share of that class.
    """
    good = np.asarray(labels) > 0
    held = np.arange(len(rows)) % 5 == 4
    if len({*good[~held]}) < 2:
        share = (good.sum() + 1) / (len(good) + 2)
        return Model(np.zeros(FEATURES), np.zeros(FEATURES), 0.0, float(np.log(share / (1 - share))))
    kept = [f for f, h in zip(rows, held, strict=True) if not h]
    ratios = log_count_ratios(kept, good[~held])
    weights = fit_margins(kept, good[~held], ratios, cost, epochs) * ratios
    plain = Model(ratios, weights, 1.0, 0.0)
    margins = np.array([np.log((s := np.clip(plain.score(f), 1e-12, 1 - 1e-12)) / (1 - s)) for f, h in zip(rows, held, strict=True) if h])
    return Model(ratios.astype(np.float32), weights.astype(np.float32), *(fit_curve(margins, good[held]) if held.any() else (1.0, 0.0)))


def train(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text", sample_size: int = 20_000) -> Model:
    """Fit to at most ``sample_size`` labelled texts, chosen by a hash of their ids.

    Rows without id or label are left out; a text labelled both ways counts as bad. The sample's ids
    and labels are small enough to send to every task, so the texts are read without a shuffle; the
    fit runs in one task over the sample's feature numbers.
    """
    chosen = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    chosen = chosen.groupBy("id").agg(F.min("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(sample_size)
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")).join(F.broadcast(saved(chosen, "labels")), "id")

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(FEATURES, bool)
        for rows in batches:
            yield pd.DataFrame({"id": rows["id"], "label": rows["label"], "found": [features(t, seen).tobytes() for t in rows["text"]]})

    def fitted(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id").drop_duplicates("id")
        model = fit([np.frombuffer(f, np.int32) for f in rows["found"]], rows["label"].to_numpy())
        return pd.DataFrame({"ratios": [model.ratios.astype(np.float32).tobytes()], "weights": [model.weights.astype(np.float32).tobytes()], "slope": [model.slope], "shift": [model.shift]})

    rows = texts.mapInPandas(found, "id long, label int, found binary")
    got = rows.groupBy().applyInPandas(fitted, "ratios binary, weights binary, slope double, shift double").first()
    if got is None:
        return fit([], np.array([]))
    return Model(np.frombuffer(got.ratios, np.float32), np.frombuffer(got.weights, np.float32), got.slope, got.shift)


def score(model: Model, name: str = "score"):
    """A column function: the model's probability that a text is good. Null counts as an empty text."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        seen = np.zeros(FEATURES, bool)
        for texts in batches:
            yield pd.Series([model.score(features(t or "", seen)) for t in texts], dtype=float)

    return lambda column: scored(column).alias(name)


def held_out(id_column: Column, folds: int = 5) -> Column:
    """Whether a row is in the fold kept for measuring, by the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(id_column.cast("string"), F.lit("")).cast("binary")) % folds == 0


def quality_scores(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text",
                   threshold: float = 0.3, sample_size: int = 20_000) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``.

    ``score`` is between 0 and 1, higher for better texts, and depends on nothing but the text;
    ``predicted`` is 1 from ``threshold`` on. Labels of held-out rows are not learnt from. Texts
    that are null, empty or repeated get scores like any other; other columns play no part.
    """
    model = train(docs, labels.where(~held_out(F.col(id_col))), label_col, id_col, text_col, sample_size)
    rows = docs.select(F.col(id_col).alias("doc_id"), held_out(F.col(id_col)).alias("held_out"), score(model)(text_or_empty(text_col)))
    return rows.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
