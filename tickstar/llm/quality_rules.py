"""Quality rules: base limits, then gradient-boosted trees over document statistics.

The trees are fitted to labelled documents with monotonic constraints, so more symbols or
more repetition can never raise a document's score. They are kept as flat node arrays, and
a block of documents is scored by stepping all rows through a tree at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstar.llm.statistics import FEATURES, labelled_sample, with_counts
from tickstar.llm.tables import read

FITTED_ROWS = 20_000
# -1: the score never rises with the feature.
FALLING = {"symbol_share": -1, "dup_line_share": -1, "repeat_share": -1}


@dataclass
class Forest:
    """All trees in one set of node arrays; a leaf points to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    base: float
    depth: int

    def __call__(self, x: np.ndarray) -> np.ndarray:
        rows, total = np.arange(len(x)), np.full(len(x), self.base)
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                node = np.where(x[rows, self.feature[node]] > self.threshold[node], self.right[node], self.left[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def fit_forest(x: np.ndarray, y: np.ndarray, directions: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2,
               bins: int = 32, least: float = 5.0) -> Forest:
    """Boost regression trees on the logistic loss. Without rows or with one class, only the base rate is learnt."""
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    nodes: list[list] = []  # feature, threshold, left, right, value
    roots: list[int] = []
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(y) else np.zeros(0) for column in x.T]
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T, strict=True)], axis=1)
    total = np.full(len(y), base)

    def grow(rows: np.ndarray, low: float, high: float, level: int) -> int:
        at = len(nodes)
        g, h = slope[rows], weight[rows]
        best = (1e-6, None)
        fit = lambda a, b: np.clip(a / (b + 1), low, high)
        gain = lambda a, b, v: a * v - (b + 1) * v * v / 2
        mine = fit(g.sum(), h.sum())
        for f in range(x.shape[1] if level < depth else 0):
            if not len(cuts[f]):
                continue
            gs = np.cumsum(np.bincount(binned[rows, f], g, len(cuts[f]) + 1))[:-1]
            hs = np.cumsum(np.bincount(binned[rows, f], h, len(cuts[f]) + 1))[:-1]
            a, b = fit(gs, hs), fit(g.sum() - gs, h.sum() - hs)
            won = gain(gs, hs, a) + gain(g.sum() - gs, h.sum() - hs, b) - gain(g.sum(), h.sum(), mine)
            won[(hs < least / 4) | (h.sum() - hs < least / 4) | ((b - a) * directions[f] < 0)] = 0
            if won.max() > best[0]:
                k = int(won.argmax())
                best = (won[k], (f, k, (a[k] + b[k]) / 2))
        nodes.append([0, 0.0, at, at, rate * float(mine)])
        if best[1]:
            f, k, middle = best[1]
            down = binned[rows, f] > k
            bounds = [(low, high), (low, high)]
            if directions[f]:
                bounds = [(low, middle), (middle, high)] if directions[f] > 0 else [(middle, high), (low, middle)]
            left = grow(rows[~down], *bounds[0], level + 1)
            right = grow(rows[down], *bounds[1], level + 1)
            nodes[at] = [f, float(cuts[f][k]), left, right, 0.0]
        return at

    def forest() -> Forest:
        columns = [np.array(c) for c in zip(*nodes, strict=True)] if nodes else [np.zeros(0)] * 5
        return Forest(np.array(roots, dtype=int), *columns, base=base, depth=depth)

    for _ in range(trees if len(np.unique(y)) == 2 else 0):
        p = 1 / (1 + np.exp(-total))
        slope, weight = y - p, p * (1 - p)
        first = len(nodes)
        roots.append(grow(np.arange(len(y)), -4.0, 4.0, 0))
        one = forest()
        one.roots, one.base = np.array([first]), 0.0
        step = one(x)
        total += np.log(step / (1 - step))
    return forest()


def learn_rules(docs: DataFrame, labels: DataFrame, rows: int = FITTED_ROWS) -> Forest:
    """Fit the trees on at most ``rows`` labelled documents; ``labels`` has doc_id and label."""
    directions = np.array([FALLING.get(f, 0) for f in FEATURES])
    return fit_forest(*labelled_sample(docs, labels, rows), directions)


def judged(docs: DataFrame, forest: Forest, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with each text's counts, base_failed, the trees' score and kept.

    A text fails the base limits with under 50 words, or if over half of its words lie in
    repeated three-word runs; null and empty texts fail. Every row is judged on its own text,
    so repeated rows get equal verdicts.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (with_counts(docs, forest, keep).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= 0.5)))


def judge_documents(spark, data_dir: str) -> DataFrame:
    """Base statistics of all documents and whether the quality rules keep them."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return judged(docs, learn_rules(docs, labels)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
