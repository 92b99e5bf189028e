"""A factorisation machine that scores the quality of texts.

Its inputs are hashed words, ratios of the text's structure and, if wanted,
metadata.  Besides a weight each input has a short vector, and two inputs
interact by the product of their vectors.  All interactions of a text sum up in
linear time: half of (sum of vectors)^2 - sum of (vectors^2).
"""

from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopdelta.llm.columns import value_column
from hopdelta.llm.sampling import at_most
from hopdelta.llm.text_statistics import STATISTICS, statistics

#: Inputs 0 to WORDS - 1 are hashed words and metadata; the structure follows, then the constant.
WORDS = 4096
STRUCTURE = ("symbols", "repeats", "duplicate lines", "distinct words", "upper case", "marks", "word length", "words")
INPUTS = WORDS + len(STRUCTURE)


def structure(text: bytes) -> np.ndarray:
    """The ratios named in ``STRUCTURE``, each roughly between 0 and 1."""
    n = dict(zip(STATISTICS, statistics(text), strict=True))
    words, chars = max(n["n_words"], 1), max(n["word_chars"], 1)
    return np.array(
        [
            min(n["n_symbols"] / words, 2) / 2,
            n["n_repeat_words"] / words,
            n["n_dup_lines"] / max(n["n_lines"], 1),
            n["n_distinct_words"] / words,
            min(n["n_upper"] / chars, 1),
            min(n["n_marks"] / words, 2) / 2,
            min(n["word_chars"] / words, 20) / 20,
            min(np.log1p(n["n_words"]) / 10, 1),
        ]
    )


def inputs(text: bytes, metadata: dict) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and values of a text's non-zero inputs; word counts have length 1 together."""
    words = Counter(text.split())
    numbers = [crc32(w) % WORDS for w in words]
    values = np.fromiter(words.values(), float, len(words))
    extra = [crc32(f"{name}={value}".encode()) % WORDS for name, value in metadata.items()]
    return (
        np.concatenate([numbers, extra, np.arange(WORDS, INPUTS)]).astype(np.int32),
        np.concatenate([values / max(np.sqrt(values @ values), 1), np.full(len(extra), 0.3), structure(text)]),
    )


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margins(self, numbers: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of the texts whose inputs begin at ``starts``, and their summed vectors."""
        scaled = values[:, None] * self.vectors[numbers]
        sums = np.add.reduceat(scaled, starts)
        pairs = (sums**2 - np.add.reduceat(scaled**2, starts)).sum(1) / 2
        return self.bias + np.add.reduceat(values * self.weights[numbers], starts) + pairs, sums

    def score(self, text: bytes, metadata: dict) -> float:
        """Probability of label 1."""
        margin = self.margins(*inputs(text, metadata), np.zeros(1, int))[0][0]
        return float(1 / (1 + np.exp(-np.clip(margin, -50, 50))))


def fit(
    rows: list[tuple[list, list]], labels: np.ndarray, rank: int = 6, rounds: int = 40, batch: int = 256
) -> FactorisationMachine:
    """Fit by adaptive gradient steps on the logistic loss, with weight decay."""
    random = np.random.default_rng(7)
    model = FactorisationMachine(0.0, np.zeros(INPUTS), random.normal(0, 0.05, (INPUTS, rank)))
    rates = [1e-6, np.full(INPUTS, 1e-6), np.full((INPUTS, rank), 1e-6)]
    numbers = [np.array(r[0], np.int32) for r in rows]
    values = [np.array(r[1], float) for r in rows]
    for _ in range(rounds if len(rows) else 0):
        order = random.permutation(len(rows))
        for chosen in (order[i : i + batch] for i in range(0, len(order), batch)):
            x, v = np.concatenate([numbers[i] for i in chosen]), np.concatenate([values[i] for i in chosen])
            sizes = np.array([len(numbers[i]) for i in chosen])
            margins, sums = model.margins(x, v, np.cumsum(sizes) - sizes)
            error = (1 / (1 + np.exp(-np.clip(margins, -50, 50))) - labels[chosen]) / len(chosen)
            e = np.repeat(error, sizes)
            steps = [error.sum(), np.bincount(x, e * v, INPUTS) + 1e-4 * model.weights, 1e-4 * model.vectors]
            slopes = (e * v)[:, None] * (np.repeat(sums, sizes, 0) - v[:, None] * model.vectors[x])
            for k in range(rank):
                steps[2][:, k] += np.bincount(x, slopes[:, k], INPUTS)
            for r, step in enumerate(steps):
                rates[r] = rates[r] + step**2
            model.bias -= 0.1 * steps[0] / np.sqrt(rates[0])
            model.weights -= 0.1 * steps[1] / np.sqrt(rates[1])
            model.vectors -= 0.05 * steps[2] / np.sqrt(rates[2])
    return model


def with_metadata(text: str, metadata: dict[str, Column] | None) -> Column:
    fields = [F.coalesce(c.cast("string"), F.lit("")).alias(name) for name, c in (metadata or {}).items()]
    return F.struct(F.col(text).alias("text"), F.struct(F.lit("").alias("none"), *fields).alias("metadata"))


def learn_quality(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    metadata: dict[str, Column] | None = None,
    max_rows: int = 4000,
) -> FactorisationMachine:
    """Fit the model on labelled documents.

    ``labels`` has the documents' key and a 0/1 label.  At most ``max_rows`` of
    its rows are used, chosen by their hash; only the inputs of these documents,
    at most ``INPUTS`` each, reach the driver.  Null labels are left out.
    Without labels every text scores 0.5 or close to it.
    """
    some = labels.select(key, F.col(label).alias("label")).where(F.col("label").isNotNull() & F.col(key).isNotNull())
    some = at_most(some, max_rows)

    def start():
        def convert(row: dict) -> tuple:
            numbers, values = inputs((row["text"] or "").encode(), row["metadata"])
            merged = np.bincount(numbers, values, INPUTS)
            kept = np.flatnonzero(merged)
            return kept.tolist(), merged[kept].tolist()

        return convert

    convert = value_column("struct<numbers:array<int>, values:array<float>>", start)
    chosen = documents.select(key, with_metadata(text, metadata).alias("row")).join(F.broadcast(some), key)
    rows = chosen.select(convert("row").alias("x"), "label").collect()
    rows.sort(key=lambda r: (r["label"], r["x"]["numbers"], r["x"]["values"]))
    return fit([tuple(r["x"]) for r in rows], np.array([r["label"] for r in rows], float))


def score_column(model: FactorisationMachine, text: str = "text", metadata: dict[str, Column] | None = None) -> Column:
    """The probability of label 1 of each whole text; null texts count as empty."""
    score = value_column("double", lambda: lambda row: model.score((row["text"] or "").encode(), row["metadata"]))
    return score(with_metadata(text, metadata))
