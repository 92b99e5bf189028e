"""Personal data in texts: exact patterns, and a trained sequence model besides.

Four patterns find e-mail addresses, IP addresses, payment cards and phone
numbers.  A linear-chain conditional random field, fitted to a small labelled
table, adds what only its surroundings give away: secrets, numbers of accounts
and documents, and phone numbers in national form.  Its features are word shapes,
the words around, and the name that a value is assigned to.  It decodes every token
of every line; what a token adds to the scores of its line is computed once for each
different token.  A model span that touches a pattern's span is left out.
"""

import re
from bisect import bisect_left
from functools import lru_cache
from itertools import chain, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import _parse_datatype_string

from hopdelta.llm.columns import batch_column, in_parts
from hopdelta.llm.personal_data_examples import EXAMPLES
from hopdelta.llm.sequence_model import SequenceModel, fit_sequences
from hopdelta.llm.spans import SpanSet

#: Kinds in the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone", "account", "secret")
SPANS = "array<struct<kind:string, start:int, end:int, by_pattern:boolean>>"

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

MARKED = re.compile(r"[0-9@]")
#: Parts of names whose values are secrets: the first within other letters too, the second alone.
SECRET_PARTS = re.compile("password|passwd|passwort|passphrase|secret|token|bearer|credential|apikey|contrase")
SECRET_WORDS = {"pass", "pwd", "pin", "auth", "clave", "kennwort"}
#: What the names before a value say about it, from nothing to a secret.
NAMES = ("nothing", "other", "key", "secret")
#: A name and its value in one token, such as ``key="value"``.
ASSIGNED = re.compile(r"""([^\s"'=:]+)["']?[=:]+["']?[^\s"'=:/]""")
TOKEN = re.compile(r"\S+")
EDGES = "\"'`,;:.!?*%$&|<>=#[]{}"
QUOTED = re.compile(r"""(?:^|[=:])["'][^"']+["']\W*$""")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(int(d) * 2 - 9 * (d > "4") for d in even)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the four patterns, leftmost and not overlapping within a kind."""
    out, last = [], 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in MAILBOX:
            start -= 1
        if start < m.start():
            last = m.end()
            out.append(("email", start, last))
    for m in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            out.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            out.append(("phone", *m.span()))
    return out


def letter_case(word: str, lower: str) -> str:
    """The shape of a word of letters in one of the usual cases, else an empty text."""
    if word == lower:
        return "x"
    if word[1:] == lower[1:]:
        return "Xx" if word[1:] else "X"
    return "X" if word == word.upper() else ""


def shape(token: str) -> str:
    """Letters as x or X, digits as d, runs shortened: ``AB-1234`` is ``X-d``."""
    if token.isalpha() and (case := letter_case(token, token.lower())):
        return case
    out = re.sub(r"[0-9]+", "d", re.sub(r"[a-z]+", "x", re.sub(r"[A-Z]+", "X", token)))
    return out if len(out) < 12 else f"mixed {len(set(out) & set('xXd'))}"


def kind_of_name(name: str) -> int:
    """Number in ``NAMES`` of what a name of any form announces; its parts may be joined by signs."""
    lower = name.lower()
    parts = [lower] if lower.isalpha() else re.split("[^a-z]+", lower)
    if SECRET_WORDS.intersection(parts) or SECRET_PARTS.search("".join(parts)):
        return 3
    return 2 if "key" in parts or "keys" in parts else 1


def assigned_to(token: str, before: str, two_before: str) -> int:
    """Number in ``NAMES`` of what a token is the value of; a name may have two words."""
    if m := ASSIGNED.search(token):
        return kind_of_name(m[1])
    return max(kind_of_name(before), kind_of_name(two_before)) if before[-1:] in ("=", ":") else 0


class Token:
    """What the features need to know of a token; the empty one stands beyond a line's ends."""

    __slots__ = ("text", "core", "value", "word", "before", "two_before")

    def __init__(self, text: str):
        self.text, self.core = text, text.strip(EDGES)
        self.word = self.core.lower() if self.core.isalpha() else ""
        #: How the token looks as a value: letters and digits mixed, long, any letters, quoted.
        mixed = any(map(str.isdigit, self.core)) and any(map(str.isalpha, self.core))
        self.value = (mixed, len(self.core) > 7, any(map(str.isalpha, self.core)), QUOTED.search(text) is not None)
        self.before = self.word or (self.core and shape(self.core))
        self.two_before = self.word or (self.core and "other")

    def own_features(self) -> list[str]:
        size, digits = min(len(self.core) // 4, 8), min(sum(map(str.isdigit, self.core)), 12)
        return ["always", f"shape {shape(self.core)}", f"size {size} mixed {self.value[0]}", f"digits {digits}", f"word {self.word}"]

    def before_features(self, value: tuple[bool, ...]) -> list[str]:
        """Of the token after this one, which looks like ``value``."""
        return [f"before {self.before}", f"before {self.before} mixed {value[0]} long {value[1]}"]

    def two_before_features(self) -> list[str]:
        return [f"two before {self.two_before}"]

    def after_features(self) -> list[str]:
        return [f"after shape {shape(self.core)}"]


def value_features(name: int, value: tuple[bool, ...]) -> list[str]:
    return [f"assigned to {NAMES[name]} with letters {value[2]} long {value[1]}", f"assigned to {NAMES[name]} quoted {value[3]}"]


def token_features(tokens: list[str], i: int) -> list[str]:
    """Shape, length and surroundings of a token; always as many."""
    two, one, own, after = (Token(tokens[j] if 0 <= j < len(tokens) else "") for j in (i - 2, i - 1, i, i + 1))
    name = assigned_to(own.text, one.text, two.text)
    around = one.before_features(own.value) + two.two_before_features() + after.after_features()
    return own.own_features() + around + value_features(name, own.value)


def parse_example(line: str) -> tuple[list[str], list[str]]:
    """Tokens and labels of an example with spans written as ``[kind text]``."""
    tokens, labels, kind = [], [], ""
    for raw in re.findall(r"\S*\[(?:" + "|".join(KINDS) + r") [^\]]+\]\S*|\S+", line):
        m = re.fullmatch(r"(\S*)\[(\w+) ([^\]]+)\](\S*)", raw)
        kind, words = (m[2], f"{m[1]}{m[3]}{m[4]}".split()) if m else ("", [raw])
        tokens += words
        labels += [kind] * len(words)
    return tokens, labels


@lru_cache(maxsize=4)
def fit_examples(examples: tuple[str, ...] = tuple(EXAMPLES)) -> SequenceModel:
    """The sequence model of a labelled table (see ``parse_example``)."""
    parsed = [parse_example(line) for line in examples]
    return fit_sequences([([token_features(t, i) for i in range(len(t))], labels) for t, labels in parsed])


#: Texts whose lines are decoded together.
ROWS = 128
VALUES = list(product((False, True), repeat=4))


class TokenScores:
    """Scores of all tokens of many lines, as sums of what each token and its neighbours add.

    They equal the sums over ``token_features``.  Tokens that no known feature tells apart
    share a row of parts.  Up to ``kept`` tokens and rows are remembered.
    """

    def __init__(self, model: SequenceModel, kept: int = 100_000):
        self.model, self.kept = model, kept
        self.sums: dict[tuple[int, ...], np.ndarray] = {}
        self.values = {value: i for i, value in enumerate(VALUES)}
        self.named = np.array([[self.sum_of(value_features(n, v)) for v in VALUES] for n in range(len(NAMES))])
        self.words = {f.split(" ")[-1] for f in model.features if re.match(r"(word|(two )?before) \S+$", f)}
        self.words |= SECRET_WORDS | {"key", "keys"}
        self.forget()

    def sum_of(self, features: list[str]) -> np.ndarray:
        numbers = tuple([self.model.features.get(f, 0) for f in features])
        if numbers not in self.sums:
            self.sums[numbers] = self.model.emission[list(numbers)].sum(0)
        return self.sums[numbers]

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.rows: dict[object, int] = {}
        k = len(self.model.labels)
        self.own, self.two, self.after = (np.empty((0, k)) for _ in range(3))
        self.before, self.facts = np.empty((0, 4, k)), np.empty((0, 4), np.int8)

    def likeness(self, texts: list[str]) -> list:
        """For each token a value that is the same for tokens with the same known features."""
        cores = [text if text.isalpha() else text.strip(",.;!?") for text in texts]
        words = [core.lower() for core in cores]
        # All words are searched for parts of secrets' names at once.
        joined, secret = "\n".join(words), set()
        for m in SECRET_PARTS.finditer(joined):
            end = joined.find("\n", m.end())
            secret.add(joined[joined.rfind("\n", 0, m.start()) + 1 : end if end >= 0 else None])
        known, out = self.words, []
        for text, core, word in zip(texts, cores, words, strict=True):
            if not core.isalpha():
                out.append(text)
            elif word in known or word in secret:
                out.append((word, core))
            else:
                out.append((letter_case(core, word) or core, min(len(core), 32) // 4))
        return out

    def learn(self, texts: list[str]) -> None:
        like = self.likeness(texts)
        new = {key: Token(text) for key, text in zip(like, texts, strict=True) if key not in self.rows}
        self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new)), strict=True))
        self.numbers.update((text, self.rows[key]) for text, key in zip(texts, like, strict=True))
        if not new:
            return
        sums, tokens = self.sum_of, new.values()
        looks = [(mixed, long, False, False) for mixed in (False, True) for long in (False, True)]
        self.own = np.concatenate([self.own, [sums(t.own_features()) for t in tokens]])
        self.two = np.concatenate([self.two, [sums(t.two_before_features()) for t in tokens]])
        self.after = np.concatenate([self.after, [sums(t.after_features()) for t in tokens]])
        self.before = np.concatenate([self.before, [[sums(t.before_features(v)) for v in looks] for t in tokens]])
        # Its look as a value, the name it holds itself, its kind as a name, and whether a value follows.
        facts = [
            (self.values[t.value], assigned_to(t.text, "", ""), kind_of_name(t.text), t.text[-1:] in ("=", ":")) for t in tokens
        ]
        self.facts = np.concatenate([self.facts, np.array(facts, np.int8)])

    def of(self, lines: list[list[str]]) -> np.ndarray:
        """A row of scores for each token of the lines, and two more before each line and after the last."""
        padded = list(chain.from_iterable(chain(("", ""), line) for line in lines)) + ["", ""]
        different = set(padded)
        if not different <= self.numbers.keys():
            if len(self.rows) > self.kept:
                self.forget()
            elif len(self.numbers) > self.kept:
                self.numbers = {}
            self.learn([t for t in different if t not in self.numbers])
        at = np.fromiter(map(self.numbers.__getitem__, padded), np.int32, len(padded))
        one, two, after = (np.roll(at, shift) for shift in (1, 2, -1))
        value, held, _, _ = self.facts[at].T
        name = np.where(self.facts[one, 3], np.maximum(self.facts[one, 2], self.facts[two, 2]), 0)
        name = np.where(held, held, name)
        return self.own[at] + self.before[one, value >> 2] + self.two[two] + self.after[after] + self.named[name, value]


def model_spans(texts: list[str], scores: TokenScores) -> list[list[tuple[str, int, int]]]:
    """What the sequence model finds in each text; every line is decoded on its own."""
    out: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    lines = [(i, line) for i, text in enumerate(texts) for line in text.split("\n")]
    words = [line.split() for _, line in lines]
    starts = np.cumsum([2, *(len(line) + 2 for line in words)])
    real = np.ones(starts[-1], bool)
    real[starts - 1] = real[starts - 2] = False
    labels = scores.model.decode_long(scores.of(words), real)
    for number in np.unique(np.searchsorted(starts, np.flatnonzero(labels), "right") - 1).tolist():
        i, line = lines[number]
        before = sum(len(other) + 1 for j, other in lines[bisect_left(lines, i, key=itemgetter(0)) : number])
        tags, spans = labels[starts[number] :][: len(words[number])], [t.span() for t in TOKEN.finditer(line)]
        cuts = np.flatnonzero(np.diff(tags)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(tags)], strict=True):
            found = line[spans[a][0] : spans[b - 1][1]]
            start = spans[a][0] + len(found) - len(found.lstrip(EDGES))
            end, kind = spans[b - 1][1] - len(found) + len(found.rstrip(EDGES)), scores.model.labels[tags[a]]
            if kind and start < end and (kind == "secret" or MARKED.search(line, start, end)):
                if kind == "secret" and (m := ASSIGNED.search(line, start, end)):
                    start = m.end() - 1
                out[i].append((kind, before + start, before + end))
    return out


def all_spans(texts: list[str], model: TokenScores) -> list[list[tuple[str, int, int, bool]]]:
    """(kind, start, end, by pattern) of each text's spans, by start and kind."""
    out = []
    for text, added in zip(texts, model_spans(texts, model), strict=True):
        exact = pattern_spans(text)
        taken = SpanSet([(a, b) for _, a, b in exact])
        spans = [(*s, True) for s in exact] + [(*s, False) for s in added if not taken.touches(*s[1:])]
        out.append(sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2])))
    return out


def find_personal_data(
    documents: DataFrame, text: str = "text", model: SequenceModel | None = None, column: str = "personal_data"
) -> DataFrame:
    """Add ``column``, the spans of each whole text, in code points.

    ``by_pattern`` tells the patterns' spans from the model's.  Null and empty
    texts have none.  Other columns stay; an existing one of this name is replaced.
    """
    fitted = model or fit_examples()
    arrow = to_arrow_type(_parse_datatype_string(SPANS))

    def start():
        scores = TokenScores(fitted)
        return in_parts(lambda part: pa.array(all_spans([t or "" for t in part.to_pylist()], scores), type=arrow), arrow, ROWS)

    return documents.withColumn(column, batch_column(SPANS, start)(F.col(text)))


def mask(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    """The text with each span, or run of overlapping spans, replaced by its first kind."""
    out, at = [], 0
    for kind, start, end, _ in spans:
        if start >= at:
            out += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_personal_data(documents: DataFrame, text: str = "text", model: SequenceModel | None = None) -> DataFrame:
    """The documents with personal data in ``text`` replaced by ``<KIND>``.

    All rows and columns stay, and null texts stay null.
    """
    fitted = model or fit_examples()

    def start():
        scores = TokenScores(fitted)

        def masked(part: pa.Array) -> pa.Array:
            texts = part.to_pylist()
            found = all_spans([t or "" for t in texts], scores)
            return pa.array([t and mask(t, spans) for t, spans in zip(texts, found, strict=True)], pa.string())

        return in_parts(masked, pa.string(), ROWS)

    return documents.withColumn(text, batch_column("string", start)(F.col(text)))
