"""Quality classifier: a generalised additive model with pairwise interactions.

Shallow trees are boosted in turn on one feature after the other, then on the feature pairs
that explain most of what is left. A tree on one feature is a step function of its bins,
so the trees of a feature add up to one look-up table. Scoring bins each feature and adds
table entries; every table can be read as the feature's effect.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstar.llm.statistics import labelled_sample, with_counts
from tickstar.llm.tables import read

FITTED_ROWS = 20_000
COARSE = 4  # bins of a feature that share one bin in a pair's table


@dataclass
class AdditiveModel:
    """Bin edges, one table per feature, and one table per chosen pair of features."""

    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]
    base: float

    def __call__(self, x: np.ndarray) -> np.ndarray:
        bins = [np.searchsorted(c, column, side="left") for c, column in zip(self.cuts, x.T, strict=True)]
        total = np.full(len(x), self.base)
        for table, at in zip(self.tables, bins, strict=True):
            total += table[at]
        for (a, b), table in self.pairs.items():
            total += table[bins[a] // COARSE, bins[b] // COARSE]
        return 1 / (1 + np.exp(-total))


def _leaf(g, h):
    return g / (h + 1)


def _step_function(g: np.ndarray, h: np.ndarray, splits: int = 3) -> np.ndarray:
    """A tree of a few splits on one feature, as a value per bin, from the bins' gradient sums."""
    edges = [0, len(g)]
    for _ in range(splits):
        best = (1e-9, None)
        for low, high in zip(edges[:-1], edges[1:], strict=True):
            a, b = np.cumsum(g[low:high]), np.cumsum(h[low:high])
            if high - low < 2:
                continue
            won = a[:-1] ** 2 / (b[:-1] + 1) + (a[-1] - a[:-1]) ** 2 / (b[-1] - b[:-1] + 1) - a[-1] ** 2 / (b[-1] + 1)
            if won.max() > best[0]:
                best = (won.max(), low + 1 + int(won.argmax()))
        if best[1] is None:
            break
        edges = sorted([*edges, best[1]])
    return np.concatenate([np.full(high - low, _leaf(g[low:high].sum(), h[low:high].sum()))
                           for low, high in zip(edges[:-1], edges[1:], strict=True)])


def _quadrants(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree with one cut on either axis, as its gain and a value per cell."""
    best, table = 0.0, np.zeros_like(g)
    for i in range(1, g.shape[0]):
        for j in range(1, g.shape[1]):
            cells = [(slice(None, i), slice(None, j)), (slice(None, i), slice(j, None)), (slice(i, None), slice(None, j)), (slice(i, None), slice(j, None))]
            sums = [(g[c].sum(), h[c].sum()) for c in cells]
            if (won := sum(a * a / (b + 1) for a, b in sums)) > best:
                best, table = won, np.zeros_like(g)
                for c, (a, b) in zip(cells, sums, strict=True):
                    table[c] = _leaf(a, b)
    return best, table


def fit_additive(x: np.ndarray, y: np.ndarray, rounds: int = 150, pair_rounds: int = 15, pairs: int = 4, rate: float = 0.1,
                 bins: int = 32) -> AdditiveModel:
    """Fit the tables on the logistic loss. Without rows or with one class, only the base rate is learnt."""
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(y) else np.zeros(0) for column in x.T]
    model = AdditiveModel(cuts, [np.zeros(len(c) + 1) for c in cuts], {}, base)
    if len(np.unique(y)) < 2:
        return model
    binned = [np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T, strict=True)]
    total = np.full(len(y), base)

    def gradients() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for table, at in zip(model.tables, binned, strict=True):
            g, h = gradients()
            step = rate * _step_function(np.bincount(at, g, len(table)), np.bincount(at, h, len(table)))
            table += step
            total += step[at]

    def cells(a: int, b: int) -> tuple[np.ndarray, tuple[int, int]]:
        shape = (len(cuts[a]) // COARSE + 1, len(cuts[b]) // COARSE + 1)
        return (binned[a] // COARSE) * shape[1] + binned[b] // COARSE, shape

    def tree(a: int, b: int) -> tuple[float, np.ndarray, np.ndarray]:
        at, shape = cells(a, b)
        g, h = gradients()
        won, table = _quadrants(*(np.bincount(at, v, shape[0] * shape[1]).reshape(shape) for v in (g, h)))
        return won, table, at

    ranked = sorted(combinations(range(len(cuts)), 2), key=lambda p: (-tree(*p)[0], p))[:pairs]
    model.pairs = {p: np.zeros(cells(*p)[1]) for p in ranked}
    for _ in range(pair_rounds):
        for pair in ranked:
            _, table, at = tree(*pair)
            model.pairs[pair] += rate * table
            total += rate * table.ravel()[at]
    return model


def held_out(key: Column) -> Column:
    """A fixed third of the ids, kept out of fitting to measure the model on."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = FITTED_ROWS) -> AdditiveModel:
    """Fit on at most ``rows`` labelled documents outside the held-out third; ``labels`` has doc_id and label."""
    return fit_additive(*labelled_sample(docs, labels.where(~held_out(F.col("doc_id"))), rows))


def scored(docs: DataFrame, model: AdditiveModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with score, 0 to 1, and predicted, 1 from a score of 0.5 up.

    Only the text decides, so repeated rows get equal scores. Null and empty texts are
    scored as texts without words.
    """
    return with_counts(docs, model, keep).select(*keep, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def score_documents(spark, data_dir: str) -> DataFrame:
    """Quality scores of all documents."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return scored(docs, learn_quality(docs, labels)).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
