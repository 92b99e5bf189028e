"""License notices in texts: fixed phrases exactly, short notices with small errors.

A notice within ``k`` edits of its standard wording still holds one of ``k + 1``
parts of that wording unchanged (the pigeonhole principle).  So each text is
searched for the exact parts, and only around them does the ``regex`` library
match the whole notice with a bounded number of errors, which verifies it and
gives its span and edits.  Words are runs of ASCII letters and digits and of all
non-ASCII characters, with A-Z lower-cased; notices are matched on the words
joined by single spaces, so line breaks and punctuation don't count as edits.
"""

from dataclasses import dataclass

import regex

from hopdelta.llm.columns import WORD_BYTES, bytes_column
from hopdelta.llm.spans import SpanSet

#: Phrases that name a license when their words stand next to each other.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Short notices as usually worded, with the label of their license.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache-2.0",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by nc nd 4 0": "cc-by-nc-nd-4.0",
    "licensed under cc by nc sa 4 0": "cc-by-nc-sa-4.0",
    "licensed under cc by nd 4 0": "cc-by-nd-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "licensed under cc by 4 0": "cc-by-4.0",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
}

#: All words; places of phrases; word positions of the first and last of them;
#: their labels; notices as [start, end) word positions with their edits.
FOUND = (
    "struct<n_words:bigint, n_base:bigint, first_word:bigint, last_word:bigint, base_labels:array<string>, "
    "notices:array<struct<label:string, start_word:bigint, end_word:bigint, edits:int, score:double>>>"
)


@dataclass(frozen=True)
class Notice:
    label: str
    words: str
    edits: int

    def parts(self) -> list[bytes]:
        """``edits + 1`` parts of the wording; one of them survives ``edits`` edits."""
        n, text = self.edits + 1, self.words.encode()
        return [text[len(text) * i // n : len(text) * (i + 1) // n] for i in range(n)]


class NoticeFinder:
    """Finds notices with one edit for every ten characters, ``max_edits`` at most."""

    def __init__(self, notices: dict[str, str], max_edits: int):
        self.notices = [Notice(label, words, min(len(words) // 10, max_edits)) for words, label in notices.items()]
        self.patterns = [
            regex.compile(rf"(?b)(?:{regex.escape(n.words, literal_spaces=True)}){{e<={n.edits}}}(?![^ ])")
            for n in self.notices
        ]

    def near(self, line: bytes, notice: Notice) -> list[tuple[int, int]]:
        """Stretches of the line around exact parts, merged where they overlap."""
        reach = len(notice.words.encode()) + 4 * notice.edits + 2
        places = set()
        for part in notice.parts():
            at = line.find(part)
            while at >= 0:
                places.add(at)
                at = line.find(part, at + 1)
        out: list[tuple[int, int]] = []
        for at in sorted(places):
            low, high = line.rfind(b" ", 0, max(0, at - reach) + 1) + 1, at + reach
            if out and low <= out[-1][1]:
                out[-1] = (out[-1][0], high)
            else:
                out.append((low, high))
        return [(low, end if (end := line.find(b" ", high)) >= 0 else len(line)) for low, high in out]

    def find(self, line: bytes) -> list[tuple[str, int, int, int, float]]:
        """(label, start word, end word, edits, score); of overlapping ones the best."""
        found = []
        for notice, pattern in zip(self.notices, self.patterns, strict=True):
            for low, high in self.near(line, notice):
                first = line.count(b" ", 0, low)
                stretch = line[low:high].decode()
                # A search for the best match would skip weaker ones before it, so each word start is tried.
                for word, at in enumerate([0, *(m.end() for m in regex.finditer(" ", stretch))], first):
                    if m := pattern.match(stretch, at):
                        edits = sum(m.fuzzy_counts)
                        end = word + len(m[0].split())
                        found.append((notice.label, word, end, edits, 1 - edits / len(notice.words)))
        found.sort(key=lambda x: (-x[4], x[1] - x[2], x[1], x[0]))
        best, taken = [], SpanSet()
        for x in found:
            if not taken.touches(x[1], x[2]):
                taken.add(x[1], x[2])
                best.append(x)
        return sorted(best, key=lambda x: x[1])


def phrase_places(line: bytes, phrases: dict[bytes, str]) -> list[tuple[int, str]]:
    """(word position, label) of each place where a phrase stands."""
    out = []
    for phrase, label in phrases.items():
        at, seen, word = line.find(phrase), 0, 0
        while at >= 0:
            word += line.count(b" ", seen, at)
            seen = at
            out.append((word, label))
            at = line.find(phrase, at + 1)
    return sorted(out)


def license_column(notices: dict[str, str] | None = None, max_edits: int = 3):
    """Column function from a text to what was ``FOUND`` in it.

    Null and empty texts have no words and no finds.
    """

    def start():
        finder = NoticeFinder(notices or NOTICES, max_edits)
        phrases = {f" {p} ".encode(): label for p, label in PHRASES.items()}

        def scan(text: bytes) -> tuple:
            words = text.translate(WORD_BYTES).split()
            line = b" ".join(words)
            places = phrase_places(b" " + line + b" ", phrases)
            return (
                len(words),
                len(places),
                places[0][0] if places else None,
                places[-1][0] if places else None,
                sorted({label for _, label in places}),
                finder.find(line),
            )

        return scan

    return bytes_column(FOUND, start)
