"""Conversations as training text, with the parts that count for the loss marked.

A template says what stands before and after each role's text, in which order roles may
speak, and whose text is learned from.  Control strings that occur inside texts are
escaped, so a formatted conversation can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """What a formatted conversation looks like, and which turns may follow each other.

    ``moves`` is a finite-state machine: for each state, the roles that may speak next
    and the state each leads to.  It starts in ``start`` and may end in ``ends``.
    No control string may hold an escape, or the first character of any control string
    but at its own start.
    """

    openings: dict[str, str]
    other_opening: tuple[str, str]  # around the name of a role that has no opening of its own
    closing: str
    moves: dict[str, dict[str, str]]
    start: str
    ends: frozenset[str]
    learned: frozenset[str] = field(default=frozenset({"assistant"}))

    def __post_init__(self) -> None:
        starts = {c[0] for c in self.controls}
        if any(set(c[1:]) & (starts | {ESCAPE}) or c[0] == ESCAPE or len(c) < 2 for c in self.controls):
            raise ValueError("control strings must start with a character that occurs nowhere else in them")

    @property
    def controls(self) -> list[str]:
        return [*self.openings.values(), *self.other_opening, self.closing]

    @cached_property
    def _marked(self) -> re.Pattern:
        """A control string with any number of escapes after its first character."""
        return re.compile("|".join(rf"{re.escape(c[0])}\\*(?={re.escape(c[1:])})" for c in self.controls))

    @cached_property
    def _control(self) -> re.Pattern:
        return re.compile("(" + "|".join(map(re.escape, self.controls)) + ")")

    def escape(self, text: str) -> str:
        return self._marked.sub(lambda found: found[0] + ESCAPE, text)

    def unescape(self, text: str) -> str:
        return self._marked.sub(lambda found: found[0].removesuffix(ESCAPE), text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """One turn as (text, whether it counts for the loss) segments."""
        before, after = self.other_opening
        opening = self.openings.get(role) or f"{before}{self.escape(role)}{after}"
        if role not in self.learned:
            return [(opening + self.escape(text) + self.closing, False)]
        return [(opening, False), (self.escape(text), True), (self.closing, False)]

    def read_turn(self, formatted: str) -> tuple[str, str]:
        """Role and text of one formatted turn."""
        _, opening, *parts = self._control.split(formatted)
        if opening == self.other_opening[0]:
            return self.unescape(parts[0]), self.unescape(parts[2])
        return next(role for role, control in self.openings.items() if control == opening), self.unescape(parts[0])

    def next_state(self, state: str, role: str) -> str | None:
        """The state after ``role`` speaks, or None if it may not."""
        return self.moves.get(state, {}).get(role)


INSTRUCTIONS = ChatTemplate(
    openings={"system": "[SYS]", "user": "[INST]", "assistant": "[/INST]"},
    other_opening=("[ROLE]", "[/ROLE]"),
    closing="</s>",
    moves={
        "new": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    start="new",
    ends=frozenset({"answered"}),
)

SEGMENTS = "array<struct<text: string, loss: boolean>>"
FORMATTED = f"conv_id long, turn_no long, segments {SEGMENTS}, state string, in_order boolean"
_SEGMENTS = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))
_FORMATTED = pa.schema([("conv_id", pa.int64()), ("turn_no", pa.int64()), ("segments", _SEGMENTS), ("state", pa.string()), ("in_order", pa.bool_())])
ROWS = 1024  # of an output batch


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def format_conversations(conversations: DataFrame, template: ChatTemplate = INSTRUCTIONS) -> DataFrame:
    """One row per turn: conv_id, turn_no (from 0), its segments, the state it leads to and whether it was in order.

    ``conversations`` has conv_id, turn, role and text; other columns are ignored.  Turns
    are ordered by ``turn``, null first, then by role and text, and repeated rows stay.
    Null roles and texts count as empty; turns with a null conv_id form one conversation.
    A role that may not speak is formatted too, but its turn is out of order and the
    state stays.  A conversation passes through one task as a stream, however long it is.
    Its turns come one after the other.  An empty table gives an empty result.
    """

    def format_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(turns(row for batch in batches for row in batch.to_pylist()), _FORMATTED)

    def turns(rows: Iterator[dict]) -> Iterator[dict]:
        current, number, state = object(), 0, template.start
        for row in rows:
            if row["conv_id"] != current:
                current, number, state = row["conv_id"], 0, template.start
            after = template.next_state(state, row["role"])
            state = after or state
            segments = [{"text": text, "loss": loss} for text, loss in template.segments(row["role"], row["text"])]
            yield {"conv_id": current, "turn_no": number, "segments": segments, "state": state, "in_order": after is not None}
            number += 1

    filled = [F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")]
    ordered = conversations.select("conv_id", "turn", *filled).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(format_turns, FORMATTED)


def in_conversation_order(formatted: DataFrame) -> DataFrame:
    """Formatted turns, such as those read from files, with each conversation's turns one after the other again."""
    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn_no")


DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, valid boolean"
_DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                      ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("valid", pa.bool_())])


def digest_conversations(formatted: DataFrame, template: ChatTemplate = INSTRUCTIONS) -> DataFrame:
    """Read formatted conversations back, and give one row for each: what it holds, in digests, and whether it is valid.

    ``formatted`` is in the order that ``format_conversations`` and
    ``in_conversation_order`` give.  turns_sha256 covers role, line feed, text and line
    feed of every turn; loss_sha256 the unescaped texts that count for the loss, without
    anything between them.  A conversation is valid when all its turns are in order and
    it ends where the template lets it end.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(read(row for batch in batches for row in batch.to_pylist()), _DIGESTS)

    def read(rows: Iterator[dict]) -> Iterator[dict]:
        held, turns, loss = None, None, None
        for row in rows:
            if held is None or row["conv_id"] != held["conv_id"]:
                if held is not None:
                    yield held | {"turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()}
                held = {"conv_id": row["conv_id"], "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
                turns, loss, in_order = hashlib.sha256(), hashlib.sha256(), True
            text = "".join(segment["text"] for segment in row["segments"])
            turns.update("{}\n{}\n".format(*template.read_turn(text)).encode())
            for segment in row["segments"]:
                if segment["loss"]:
                    learned = template.unescape(segment["text"])
                    loss.update(learned.encode())
                    held["loss_chars"] += len(learned)
            held["n_turns"] += 1
            held["formatted_chars"] += len(text)
            in_order = in_order and row["in_order"]
            held["valid"] = in_order and row["state"] in template.ends
        if held is not None:
            yield held | {"turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()}

    return formatted.mapInArrow(digest, DIGESTS)
