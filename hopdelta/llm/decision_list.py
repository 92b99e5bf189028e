"""Quality rules learned as a decision list of threshold conjunctions.

Sequential covering: a rule grows by the threshold condition with the best
information gain until it covers no good rows, is pruned back on rows it has not
seen, and the rows it covers are taken out before the next rule.  A rule that
isn't precise enough on the unseen rows ends the list.  The list becomes one
conditional expression of Spark columns, so it runs without Python and reads as
plain thresholds.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopdelta.llm.sampling import at_most

#: Ratios of the text statistics that conditions may test, as SQL over their columns.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Condition:
    """``feature`` above (or at most) ``threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.feature].to_numpy()
        return values > self.threshold if self.above else values <= self.threshold

    def column(self, features: dict[str, str]) -> Column:
        value = F.expr(features[self.feature])
        return value > F.lit(self.threshold) if self.above else value <= F.lit(self.threshold)

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass
class DecisionList:
    """Rules in order; a row that fits none of them is kept."""

    rules: list[list[Condition]] = field(default_factory=list)
    features: dict[str, str] = field(default_factory=lambda: dict(FEATURES))

    def rule(self) -> Column:
        """The number, from 1, of the first rule that rejects a row; null if kept."""
        out = None
        for number, rule in enumerate(self.rules, 1):
            test = F.lit(True)
            for condition in rule:
                test &= condition.column(self.features)
            out = (F if out is None else out).when(test, F.lit(number))
        return F.lit(None).cast("int") if out is None else out

    def __str__(self) -> str:
        return "\n".join(f"reject if {' and '.join(map(str, rule))}" for rule in self.rules)


def covered(rule: list[Condition], rows: pd.DataFrame) -> np.ndarray:
    out = np.ones(len(rows), bool)
    for condition in rule:
        out &= condition.holds(rows)
    return out


def grow(rows: pd.DataFrame, bad: np.ndarray, features: list[str], cuts: int) -> list[Condition]:
    """Add the condition with the best gain until only bad rows are covered."""
    rule: list[Condition] = []
    inside = np.ones(len(rows), bool)
    while bad[inside].sum() and (~bad[inside]).any():
        before = np.log2(bad[inside].mean())
        best, gain = None, 1e-9
        for feature in features:
            values = rows[feature].to_numpy()[inside]
            edges = np.unique(np.quantile(values, np.linspace(0, 1, cuts)))
            for threshold in (edges[1:] + edges[:-1]) / 2:
                for above in (True, False):
                    chosen = bad[inside][(values > threshold) == above]
                    if chosen.sum() and (g := chosen.sum() * (np.log2(chosen.mean()) - before)) > gain:
                        best, gain = Condition(feature, above, float(threshold)), g
        if best is None:
            break
        rule = [c for c in rule if (c.feature, c.above) != (best.feature, best.above)] + [best]
        inside &= best.holds(rows)
    return rule


def prune(rule: list[Condition], rows: pd.DataFrame, bad: np.ndarray) -> list[Condition]:
    """The rule's beginning that separates bad from good best on unseen rows."""

    def worth(n: int) -> float:
        hit = bad[covered(rule[:n], rows)]
        return (2 * hit.sum() - len(hit)) / max(len(hit), 1)

    return rule[: max(range(1, len(rule) + 1), key=lambda n: (round(worth(n), 3), -n))]


def rows_to_learn(
    labelled: DataFrame, label: str, features: dict[str, str], max_rows: int, key: str = "doc_id"
) -> DataFrame:
    """``label`` and features of at most ``max_rows`` labelled rows.

    ``key``, if there is such a column, takes part in the draw, so that copies of a
    text are drawn one by one and not all together.
    """
    chosen = labelled.where(F.col(label).isNotNull()).select(
        *[F.col(key).alias("row key")] * (key in labelled.columns),
        F.col(label).alias("label"),
        *[F.expr(sql).cast("double").alias(name) for name, sql in features.items()],
    )
    return at_most(chosen, max_rows).drop("row key")


def learn_decision_list(
    labelled: DataFrame,
    label: str = "quality",
    features: dict[str, str] | None = None,
    max_rows: int = 20_000,
    precision: float = 0.97,
    max_rules: int = 12,
    cuts: int = 64,
) -> DecisionList:
    """Learn rules that reject rows with label 0.

    ``labelled`` holds the columns that ``features`` use, and the label.  At most
    ``max_rows`` rows are used, chosen by their hash; rows without a label are
    left out.  Only their features reach the driver.  Rules are grown on two
    thirds of them and pruned and tested on the rest; a list ends before a rule
    less precise than ``precision``.  Without labels of both kinds it is empty.
    """
    features = dict(features or FEATURES)
    rows = rows_to_learn(labelled, label, features, max_rows).toPandas().fillna(0.0)
    bad = rows["label"].to_numpy() == 0
    unseen = np.arange(len(rows)) % 3 == 2
    learned = DecisionList(features=features)
    while len(learned.rules) < max_rules and bad[~unseen].any() and (~bad).any():
        rule = grow(rows[~unseen], bad[~unseen], list(features), cuts)
        if not rule:
            break
        rule = prune(rule, rows[unseen], bad[unseen]) if unseen.any() else rule
        hit = covered(rule, rows)
        if not bad[hit].any() or bad[hit & unseen].sum() < precision * max(1, (hit & unseen).sum()):
            break
        learned.rules.append(rule)
        rows, bad, unseen = rows[~hit], bad[~hit], unseen[~hit]
    return learned
