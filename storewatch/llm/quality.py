"""Quality scores from a sparse ensemble of rules over text statistics.

Boosted trees are grown on a bounded sample of labelled texts. Every path from
a root to a node is a rule, a conjunction of thresholds on statistics. A
logistic regression with a lasso penalty then picks and weights a few of the
rules. Statistics and rules are Spark column expressions, so scoring is one
projection over the documents, without Python on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add, and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storewatch.llm.labels import held_out, labelled_sample

THRESHOLD = 0.5
#: Labelled texts learned from, for each label.
PER_CLASS = 3000
TREES, DEPTH, LEAST_LEAF = 24, 3, 4
PENALTY = 0.002

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _without(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of whole texts by name; null counts as empty, and shares of nothing are zero."""
    text = F.coalesce(text, F.lit(""))
    words = F.split(text, r"[ \t-\r]+")
    lines = F.split(text, "\n")
    chars, n = F.length(text), F.size(words)
    least = F.greatest(chars, F.lit(1))
    return {
        "words": n.cast("double"),
        "word_length": chars / n,
        "symbol_share": _without(text, "#*$%&|<>") / least,
        "mark_share": _without(text, "!?") / least,
        "upper_share": _without(text, _UPPER) / least,
        "digit_share": _without(text, "0123456789") / least,
        "stop_share": _without(text, ".,") / least,
        "distinct_words": F.size(F.array_distinct(words)) / n,
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "words_per_line": n / F.size(lines),
    }


#: A rule is a tuple of (statistic, True if above, threshold).
Rule = tuple[tuple[int, bool, float], ...]


def _best_split(x: np.ndarray, residual: np.ndarray) -> tuple[int, float] | None:
    """Statistic and threshold that lower the squared error of the residuals most."""
    best, found = 1e-9, None
    n, total = len(residual), residual.sum()
    for j in range(x.shape[1]):
        order = np.argsort(x[:, j], kind="stable")
        value, left = x[order, j], np.cumsum(residual[order])[:-1]
        count = np.arange(1, n)
        gain = left**2 / count + (total - left)**2 / (n - count) - total**2 / n
        gain[(value[1:] == value[:-1]) | (count < LEAST_LEAF) | (n - count < LEAST_LEAF)] = -1
        i = int(gain.argmax()) if len(gain) else 0
        if len(gain) and gain[i] > best:
            best, found = gain[i], (j, float((value[i] + value[i + 1]) / 2))
    return found


def grow_rules(x: np.ndarray, y: np.ndarray, seed: int = 0) -> list[Rule]:
    """The distinct paths of small boosted trees, each grown on half of the examples."""
    draw, rules = np.random.default_rng(seed), {}
    score = np.zeros(len(y))

    def grow(mine: np.ndarray, path: Rule, residual: np.ndarray) -> None:
        if path:
            rules[path] = None
        split = _best_split(x[mine], residual[mine]) if len(path) < DEPTH and len(mine) > 1 else None
        if split is None:
            inside = covered(path, x)
            score[inside] += 0.5 * residual[mine].mean() * 4
            return
        j, at = split
        above = x[mine, j] > at
        grow(mine[~above], (*path, (j, False, at)), residual)
        grow(mine[above], (*path, (j, True, at)), residual)

    for _ in range(TREES):
        residual = y - 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        grow(draw.permutation(len(y))[:max(2 * LEAST_LEAF, len(y) // 2)], (), residual)
    return list(rules)


def covered(rule: Rule, x: np.ndarray) -> np.ndarray:
    """Which rows of statistics a rule holds for."""
    out = np.ones(len(x), bool)
    for j, above, at in rule:
        out &= (x[:, j] > at) == above
    return out


def fit_lasso(rules: np.ndarray, y: np.ndarray, steps: int = 1500) -> tuple[float, np.ndarray]:
    """Intercept and sparse logistic weights, both labels counting alike."""
    share = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    intercept, weights = 0.0, np.zeros(rules.shape[1])
    rate = 4 / (1 + (rules.sum(1) * share).sum())
    ahead, last, t = (intercept, weights), (intercept, weights), 1.0
    for _ in range(steps):  # accelerated proximal gradient
        error = share * (1 / (1 + np.exp(-np.clip(ahead[0] + rules @ ahead[1], -30, 30))) - y)
        new = ahead[1] - rate * (error @ rules)
        new = np.sign(new) * np.maximum(0, np.abs(new) - rate * PENALTY)
        now = (ahead[0] - rate * error.sum(), new)
        t, before = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        pull = (before - 1) / t
        ahead = tuple(a + pull * (a - b) for a, b in zip(now, last))
        last = now
    return float(last[0]), last[1]


@dataclass
class RuleEnsemble:
    intercept: float
    rules: list[tuple[Rule, float]]

    def score(self, statistics: list[Column]) -> Column:
        """The rules as one column expression over columns of statistics."""
        held = [F.when(reduce(and_, [statistics[j] > at if above else statistics[j] <= at
                                     for j, above, at in rule]), weight).otherwise(0.0)
                for rule, weight in self.rules]
        return 1 / (1 + F.exp(-reduce(add, held, F.lit(self.intercept))))


def learn_quality(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> RuleEnsemble:
    """Fit rules to at most `per_class` texts of either label, none of them held out.

    Without both labels, the ensemble has no rules and gives the one label there
    is, or 0.5 without any.
    """
    statistics = [c.alias(name) for name, c in text_statistics(F.col("text")).items()]
    sample = labelled_sample(docs, labels, "quality", per_class, *statistics)
    y = np.array([row[0] for row in sample], float)
    if len(set(y.tolist())) < 2:
        return RuleEnsemble(0.0 if not len(y) else 20 * y[0] - 10, [])
    x = np.array([row[1:] for row in sample], float)
    rules = grow_rules(x, y)
    intercept, weights = fit_lasso(np.column_stack([covered(r, x) for r in rules]).astype(float), y)
    return RuleEnsemble(intercept, [(r, float(w)) for r, w in zip(rules, weights) if w])


def quality_report(docs: DataFrame, model: RuleEnsemble, threshold: float = THRESHOLD) -> DataFrame:
    """Score and verdict of every row of `docs`; null and empty texts are scored as empty."""
    statistics = text_statistics(F.col("text"))
    measured = docs.select("doc_id", F.array(*[c.cast("double") for c in statistics.values()]).alias("s"))
    score = model.score([F.col("s")[j] for j in range(len(statistics))])
    return (measured.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
                    .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
