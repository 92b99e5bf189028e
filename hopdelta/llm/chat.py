"""Chat formatting: turns in order, with markers, as text segments with loss flags.

A declarative template names each role's marker, the end marker, the roles whose
text is trained on, and which role may follow which.  That last table is a
finite-state machine; it runs over each conversation's turns and says whether
each turn was allowed and whether the conversation may end there.

Conversations stream through sorted partitions turn by turn, so a conversation of
any length needs the memory of a few turns.  Control strings inside texts are
escaped with a backslash, so formatted text can be read back exactly.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written, which texts count for the loss, and which order is valid.

    ``follows`` has the roles allowed after each role; ``""`` stands for the
    start.  A conversation may end after a role in ``last``.
    """

    markers: dict[str, str] = field(
        default_factory=lambda: {"system": "System", "user": "User", "assistant": "Assistant"}
    )
    begin: str = "### "
    colon: str = ": "
    end: str = "</turn>"
    after: str = "\n"
    trained: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    last: tuple[str, ...] = ("assistant",)

    def _escapes(self) -> re.Pattern:
        starts = [f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in (self.begin, self.end)]
        return re.compile("|".join([r"\\", *starts]))

    def escape(self, text: str) -> str:
        return self._escapes().sub(r"\\\g<0>", text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The turn as (text, counts for the loss) segments.

        A role without a marker of its own is written as ``=role``.
        """
        marker = self.markers.get(role) or "=" + self.escape(role).replace(":", "\\:")
        return [
            (f"{self.begin}{marker}{self.colon}", False),
            (self.escape(text), role in self.trained),
            (self.end + self.after, False),
        ]

    def turn_pattern(self) -> re.Pattern:
        """Matches one formatted turn; groups: marker, escaped text."""
        end = re.escape(self.end)
        body = rf"[^\\{re.escape(self.end[0])}]*"
        return re.compile(
            rf"{re.escape(self.begin)}((?:[^\\:]|\\.)*){re.escape(self.colon)}"
            rf"({body}(?:(?:\\.|(?!{end}){re.escape(self.end[0])}){body})*){end}{re.escape(self.after)}",
            re.DOTALL,
        )

    def read(self, formatted: str) -> Iterator[tuple[str, str]]:
        """(role, text) of each turn of a formatted text."""
        roles, at, pattern = {m: role for role, m in self.markers.items()}, 0, self.turn_pattern()
        while at < len(formatted):
            m = pattern.match(formatted, at)
            if m is None:
                raise ValueError(f"no turn at character {at}")
            yield roles.get(m[1]) or unescape(m[1][1:]), unescape(m[2])
            at = m.end()


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_conversations(
    turns: DataFrame, template: ChatTemplate | None = None, conversation: str = "conv_id"
) -> DataFrame:
    """One row per turn, in the conversation's order within each partition.

    ``turns`` has the conversation's column, ``turn``, ``role`` and ``text``;
    other columns are ignored.  Returns the conversation, ``position`` from 0,
    ``allowed`` (the role may follow the turns so far), ``may_end`` and
    ``segments``; joined, a conversation's segments are its formatted text.

    Null texts and roles count as empty; an empty or unknown role is written but
    never allowed.  Null turns come first, turns with equal numbers are ordered
    by role and text, and repeated rows are repeated turns.  All conversations are
    written, valid or not; rows with a null conversation form one.
    """
    template = template or ChatTemplate()
    rows = turns.select(
        F.col(conversation).alias("conversation"),
        F.col("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    key = rows.schema["conversation"].dataType.simpleString()
    returns = (
        f"conversation {key}, position bigint, allowed boolean, may_end boolean, "
        "segments array<struct<text:string, loss:boolean>>"
    )
    schema = to_arrow_schema(_parse_datatype_string(returns))

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, position, state = object(), 0, ""
        for batch in batches:
            out = []
            columns = (batch.column(c).to_pylist() for c in ("conversation", "role", "text"))
            for conv, role, text in zip(*columns, strict=True):
                if conv != current:
                    current, position, state = conv, 0, ""
                allowed = role in template.follows.get(state, ())
                state = role if allowed else None
                out.append((conv, position, allowed, state in template.last, template.segments(role, text)))
                position += 1
            yield pa.RecordBatch.from_struct_array(pa.array(out, pa.struct(schema)))

    ordered = rows.repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "text")
    return ordered.mapInArrow(formatted, returns).withColumnRenamed("conversation", conversation)


def conversation_digests(formatted: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Read formatted conversations back and sum up what they hold, one row each.

    ``formatted`` comes straight from ``format_conversations``, in its order.
    Returns the conversation; ``n_turns``; ``turns_sha256`` of role, line break,
    text and line break per turn; ``loss_chars`` and ``loss_sha256`` of the text
    under the loss mask, unescaped; ``formatted_chars``; and ``valid``, whether
    every turn was allowed and the conversation may end as it does.
    """
    template = template or ChatTemplate()
    conversation = formatted.columns[0]
    key = formatted.schema[conversation].dataType.simpleString()
    returns = (
        f"conversation {key}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
        "formatted_chars bigint, valid boolean"
    )
    schema = to_arrow_schema(_parse_datatype_string(returns))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: Digest | None = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if now is None or row["position"] == 0:
                    done += [now.row()] if now else []
                    now = Digest(row[conversation])
                now.add(row, template)
            yield pa.RecordBatch.from_struct_array(pa.array(done, pa.struct(schema)))
        if now:
            yield pa.RecordBatch.from_struct_array(pa.array([now.row()], pa.struct(schema)))

    return formatted.mapInArrow(summed, returns).withColumnRenamed("conversation", conversation)


class Digest:
    """Running counts and hashes of one conversation."""

    def __init__(self, conversation: object):
        self.conversation = conversation
        self.turns, self.loss = sha256(), sha256()
        self.n_turns = self.loss_chars = self.chars = 0
        self.allowed, self.may_end = True, False

    def add(self, row: dict, template: ChatTemplate) -> None:
        text = "".join(s["text"] for s in row["segments"])
        for role, said in template.read(text):
            self.n_turns += 1
            self.turns.update(f"{role}\n{said}\n".encode())
        learned = "".join(unescape(s["text"]) for s in row["segments"] if s["loss"])
        self.loss.update(learned.encode())
        self.loss_chars += len(learned)
        self.chars += len(text)
        self.allowed &= row["allowed"]
        self.may_end = row["may_end"]

    def row(self) -> tuple:
        hashes = self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest()
        return self.conversation, self.n_turns, *hashes, self.chars, self.allowed and self.may_end
