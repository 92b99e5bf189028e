"""Benchmark decontamination: find benchmark passages in documents, remove them.

A benchmark item is the set of its windows of ``length`` consecutive words
(one shorter window if it has fewer words).  The windows of one block of items
form a hash set that is sent to every executor; each document's word windows
are looked up in it, and every hit is verified word by word.  Words are runs of
ASCII letters and digits and of all non-ASCII characters, with A-Z lower-cased.

A block holds a bounded number of words.  A larger benchmark is scanned in
several passes, one for each block.  Each adds to the findings of those before,
which are checkpointed, so only one block's hash set is in memory at a time and
nothing is left out.
"""

import re
from collections import defaultdict
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopdelta.llm.columns import WORD_BYTES, free_name, value_column
from hopdelta.session import checkpoint_root

#: n_words; runs of hit words as [start, end) word positions; ids of the items found.
FINDINGS = "struct<n_words:bigint, runs:array<struct<start:int, end:int>>, items:array<string>>"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


class WindowSet:
    """The word windows of some benchmark items, by length and hash."""

    def __init__(self, items: list[tuple[str, str]], length: int):
        self.words: dict[bytes, int] = {}
        self.windows: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            ids = [self.words.setdefault(w, len(self.words) + 1) for w in split_words(text.encode())]
            n = min(length, len(ids))
            for i in range(len(ids) - n + 1 if n else 0):
                self.windows[n][np.array(ids[i : i + n], np.int32).tobytes()].add(item)
        self.windows = {n: dict(w) for n, w in self.windows.items()}
        self.hashes, self.first = {}, {}
        for n, w in self.windows.items():
            rows = np.frombuffer(b"".join(w), np.int32).reshape(-1, n)
            self.hashes[n] = np.unique(window_hashes(rows))
            self.first[n] = np.zeros(len(self.words) + 1, bool)
            self.first[n][rows[:, 0]] = True

    def scan(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie in an occurring window, and whose windows they are."""
        hit, found = np.zeros(len(words), bool), set()
        ids = np.fromiter(map(self.words.get, words, repeat(0)), np.int32, len(words))
        unknown = np.concatenate(([0], np.cumsum(ids == 0)))
        for n, windows in self.windows.items():
            if n > len(words):
                continue
            starts = np.flatnonzero(self.first[n][ids[: len(ids) - n + 1]] & (unknown[n:] == unknown[:-n]))
            if not len(starts):
                continue
            rows, known = np.lib.stride_tricks.sliding_window_view(ids, n)[starts], self.hashes[n]
            hashes = window_hashes(rows)
            likely = known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes
            for start, row in zip(starts[likely].tolist(), rows[likely], strict=True):
                if owners := windows.get(row.tobytes()):
                    hit[start : start + n] = True
                    found |= owners
        return hit, found


def split_words(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def window_hashes(rows: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each row of word numbers."""
    out = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        out = out * np.uint64(0x9E3779B97F4A7C15) + column.astype(np.uint64)
    return out


def runs_of(hit: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.view(np.int8), [0]))))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


def removed_spans(text: str, runs: list[tuple[int, int]]) -> str:
    """The text without its hit words and what stands between them."""
    words = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for start, end in runs:
        kept.append(text[at : words[start][0]])
        at = words[end - 1][1]
    return "".join([*kept, text[at:]])


def find_benchmark(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    length: int = 10,
    block_words: int = 200_000,
    column: str = "findings",
    cut: bool = False,
) -> DataFrame:
    """Add ``column`` to every document: its word count, hit runs and items.

    ``benchmark`` has ``item_id`` and ``text``.  All other columns of the
    documents stay; an existing column of this name is replaced.  Null and empty
    texts have no words; items without words are never found, and equal items
    are each reported.  An empty benchmark finds nothing.  With ``cut``, field ``rest``
    is the text without its hit words, and null for texts without any.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").alias("words")).where(
        "item IS NOT NULL AND words IS NOT NULL"
    )
    total = items.agg(F.sum(F.size(F.split("words", r"\s+")))).first()[0] or 0
    blocks = -(-total // block_words) or 1
    out = documents.withColumn(column, F.lit(None).cast(FINDINGS))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block)
        last = block == blocks - 1
        scan = scanner([tuple(row) for row in part.collect()], length, cut and last)
        out = out.withColumn(column, scan(F.struct(F.col(text).alias("text"), F.col(column).alias("findings"))))
        if not last:
            checkpoint_root(documents.sparkSession)
            out = out.checkpoint()
    return out


def scanner(items: list[tuple[str, str]], length: int, cut: bool):
    """Column function that adds one block's findings to those of earlier blocks."""

    def start():
        windows = WindowSet(items, length)

        def scan(row: dict) -> tuple:
            words = split_words((row["text"] or "").encode())
            hit, found = windows.scan(words)
            if before := row["findings"]:
                for run in before["runs"]:
                    hit[run["start"] : run["end"]] = True
                found.update(before["items"])
            runs = runs_of(hit)
            rest = (removed_spans(row["text"], runs) if runs else None,) if cut else ()
            return len(words), runs, sorted(found), *rest

        return scan

    return value_column(f"{FINDINGS[:-1]}, rest:string>" if cut else FINDINGS, start)


def remove_contaminated(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", spans: bool = False, length: int = 10
) -> DataFrame:
    """Drop the documents that hold a benchmark passage, or only the passages.

    A document goes if at least ``length`` words in a row are hit.  Shorter hits,
    of items such as "yes", are cut out of it.  With ``spans``, every document
    stays and loses its hit words.  The columns are those of ``documents``.
    """
    name = free_name(documents, "benchmark findings")
    found = find_benchmark(documents, benchmark, text, length, column=name, cut=True)
    if not spans:
        found = found.where(~F.exists(F.col(name)["runs"], lambda run: run["end"] - run["start"] >= length))
    return found.withColumn(text, F.coalesce(F.col(name)["rest"], text)).select(documents.columns)
