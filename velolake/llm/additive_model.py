"""Document quality by a generalised additive model with pairwise interactions.

Every text becomes a few surface measures, each cut into bins. The model is a sum of one lookup
table per measure and one per chosen pair of measures. Boosting visits the measures in turn,
fits a shallow tree to the current error on that measure alone and adds it to its table; the
pairs follow on what the single tables leave. A score is the logistic of the tables' sum.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents the model is fitted on, drawn by hash; a fixed bound at every corpus size.
MAX_SAMPLE = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, PAIR_ROUNDS, RATE, LEAST_WEIGHT = 200, 60, 0.1, 1.0

UPPER, LOWER, DIGITS = bytes(range(65, 91)), bytes(range(97, 123)), bytes(range(48, 58))
BLANKS, OTHER = b" \t\n\v\f\r", bytes(range(128, 256))
NAMES = ["words", "word_length", "distinct_words", "distinct_lines", "line_words", "upper", "digits",
         "signs", "non_ascii", "repeats", "sign_words"]


def measures(text: bytes) -> list[float]:
    """The measures of ``NAMES`` for a text; shares are of its non-blank bytes, words or lines."""
    size = len(text)
    without = lambda drop: len(text.translate(None, drop))
    solid = max(without(BLANKS), 1)
    tokens = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n, m = max(len(tokens), 1), max(len(lines), 1)
    upper, digits, other = size - without(UPPER), size - without(DIGITS), size - without(OTHER)
    signs = solid - (size - without(LOWER)) - upper - digits - other if tokens else 0
    return [np.log1p(len(tokens)), solid / n, len(set(tokens)) / n ** 0.9, len(set(lines)) / m, np.log1p(n / m), upper / solid,
            digits / solid, signs / solid, other / solid, sum(map(bytes.__eq__, tokens, tokens[1:])) / n,
            sum(not t.translate(None, b"!#$%&*+-/<=>?@\\^_|~") for t in tokens) / n]


def _best_cut(grad: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best two-way cut of binned gradients."""
    g, w = np.cumsum(grad)[:-1], np.cumsum(weight)[:-1]
    rest_g, rest_w = grad.sum() - g, weight.sum() - w
    gain = np.where((w > LEAST_WEIGHT) & (rest_w > LEAST_WEIGHT), g * g / (w + 1) + rest_g * rest_g / (rest_w + 1), -np.inf)
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (-np.inf, 0)


def _tree(grad: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Steps of a shallow tree over the bins of one measure."""
    gain, cut = _best_cut(grad, weight)
    if depth == 0 or gain == -np.inf:
        return np.full(len(grad), grad.sum() / (weight.sum() + 1))
    return np.concatenate([_tree(grad[:cut], weight[:cut], depth - 1), _tree(grad[cut:], weight[cut:], depth - 1)])


def _pair_tree(grad: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and steps of a tree that cuts the first measure, then the second on either side."""
    best = (-np.inf, np.zeros_like(grad))
    for cut in range(1, len(grad)):
        halves = [(grad[:cut].sum(0), weight[:cut].sum(0)), (grad[cut:].sum(0), weight[cut:].sum(0))]
        gain = sum(_best_cut(g, w)[0] for g, w in halves)
        if gain > best[0]:
            steps = np.stack([_tree(g, w, 1) for g, w in halves])
            best = (gain, np.repeat(steps, [cut, len(grad) - cut], axis=0))
    return best


@dataclass
class AdditiveModel:
    """Lookup tables over binned measures; ``pairs`` maps two measures to their joint table."""

    edges: np.ndarray
    base: float
    tables: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, x: np.ndarray) -> np.ndarray:
        """Bin numbers of rows of measures."""
        return np.stack([np.searchsorted(e, c, "right") for e, c in zip(self.edges, x.T)], axis=1)

    def total(self, x: np.ndarray) -> np.ndarray:
        """Log odds of rows of measures."""
        at = self.bins(x)
        out = self.base + self.tables[np.arange(at.shape[1]), at].sum(1)
        coarse = at * PAIR_BINS // BINS
        for (i, j), table in self.pairs.items():
            out += table[coarse[:, i], coarse[:, j]]
        return out

    def score(self, text: Column) -> Column:
        """Chance that a text has label 1; NULL and empty texts are scored alike."""

        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            x = np.array([measures(t.as_py() or b"") for t in texts]).reshape(-1, len(NAMES))
            return pa.array(1 / (1 + np.exp(-self.total(x))), pa.float64())

        return scored(text.cast("binary"))


def boost(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Fit the tables to measures ``x`` and labels ``y``; without rows every score is one half."""
    n = x.shape[1]
    quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = np.quantile(x, quantiles, axis=0).T if len(x) else np.zeros((n, BINS - 1))
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), np.zeros((n, BINS)), {})
    if not len(x):
        return model
    at = model.bins(x)
    total = np.full(len(y), model.base)

    def error() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return y - chance, chance * (1 - chance)

    for _ in range(ROUNDS):
        for f in range(n):
            grad, weight = error()
            step = RATE * _tree(np.bincount(at[:, f], grad, BINS), np.bincount(at[:, f], weight, BINS), 2)
            model.tables[f] += step
            total += step[at[:, f]]

    coarse, size = at * PAIR_BINS // BINS, PAIR_BINS * PAIR_BINS

    def joint(i: int, j: int) -> tuple[float, np.ndarray]:
        cell = coarse[:, i] * PAIR_BINS + coarse[:, j]
        return _pair_tree(*(np.bincount(cell, v, size).reshape(PAIR_BINS, PAIR_BINS) for v in error()))

    chosen = sorted(combinations(range(n), 2), key=lambda p: -joint(*p)[0])[:PAIRS]
    model.pairs = {p: np.zeros((PAIR_BINS, PAIR_BINS)) for p in chosen}
    for _ in range(PAIR_ROUNDS):
        for i, j in chosen:
            step = RATE * joint(i, j)[1]
            model.pairs[i, j] += step
            total += step[coarse[:, i], coarse[:, j]]
    return model


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
        max_sample: int = MAX_SAMPLE) -> AdditiveModel:
    """Model of ``labels`` (id and a 0/1 label) on at most ``max_sample`` labelled documents.

    Labels that are NULL or have no document are ignored, and texts that are NULL count as empty.
    Only measures and labels of the sample reach the driver.
    """
    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([measures(t.as_py() or b"") for t in texts], pa.list_(pa.float64()))

    drawn = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("_id"), F.col(label_col).alias("_label")).orderBy(F.xxhash64("_id"), "_id", "_label").limit(max_sample)
    sample = docs.join(F.broadcast(drawn), F.col(id_col) == F.col("_id")).select(
        measured(F.col(text_col).cast("binary")).alias("x"), "_label").limit(2 * max_sample).collect()
    x = np.array([r.x for r in sample]).reshape(-1, len(NAMES))
    return boost(x, np.array([float(r["_label"]) for r in sample]))
