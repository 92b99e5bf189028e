"""Counts that describe a text's structure, for quality rules and classifiers."""

from itertools import count

import numpy as np

from hopdelta.llm.columns import bytes_column

SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))

#: Words are runs of anything but ASCII white space.
STATISTICS = {
    "n_words": "words",
    "word_chars": "characters in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words inside a three-word window that the text holds at least twice",
    "n_lines": "lines with a word",
    "n_distinct_words": "distinct words",
    "n_upper": "letters A-Z",
    "n_marks": "exclamation and question marks",
}


def statistics(text: bytes) -> tuple[int, ...]:
    """The counts named in ``STATISTICS``, in their order."""
    words = text.split()
    solid = text.translate(None, SPACES)
    lines = [line for line in text.split(b"\n") if line.strip()]
    numbers: dict[bytes, int] = dict(zip(dict.fromkeys(words), count(), strict=False))
    return (
        len(words),
        len(solid.decode()),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), len(numbers)),
        len(lines),
        len(numbers),
        len(text) - len(text.translate(None, UPPER)),
        text.count(b"!") + text.count(b"?"),
    )


def repeated_words(ids: np.ndarray, distinct: int) -> int:
    """Words that lie in a three-word window occurring twice or more."""
    if len(ids) < 4:
        return 0
    pairs = ids[:-1] * distinct + ids[1:]
    if distinct > 2_000_000:
        pairs = np.unique(pairs, return_inverse=True)[1]
    order = np.argsort(windows := pairs[:-1] * distinct + ids[2:], kind="stable")
    same = np.diff(windows[order]) == 0
    twice = np.zeros(len(windows), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    inside = np.zeros(len(ids), bool)
    for shift in range(3):
        inside[shift : shift + len(windows)] |= twice
    return int(inside.sum())


def statistics_column():
    """Column function from a text to a struct of its ``STATISTICS``; null counts as empty."""
    return bytes_column(f"struct<{', '.join(f'{name}:bigint' for name in STATISTICS)}>", lambda: statistics)
