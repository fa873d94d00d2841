"""Rebuild conversations from their event logs and render them as training text.

A log holds one row per event: ``conv_id``, ``message`` (the place in the conversation), ``seq``
(the order in which events were written), ``kind``, ``role`` and ``text``. The kinds are

- ``turn``: a complete message; each one opens a message of its own, repeated rows included;
- ``delta``: a streamed piece, appended to the message at its place (which it opens if need be);
- ``edit``: new text for the message at its place;
- ``regenerate``: takes back the message at its place and all that was logged after that place
  before this event; later deltas write both anew.

Events are dealt to tasks by conversation and sorted by message and sequence, so a task folds them
in one pass and holds a single message and the part being rendered, however long the conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
# Strings that chat models read as commands. Each holds its opening bracket only as its first character.
CONTROL = [OPEN, CLOSE, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<SYS>>", "</SYS>>"]
_TAILS = "|".join(re.escape(c[1:]) for c in CONTROL)
_PLAIN = re.compile(rf"([<\[])(\\*)(?={_TAILS})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={_TAILS})")
_TURN = re.compile(re.escape(OPEN) + r"([^\n]*)\n(.*?)" + re.escape(CLOSE) + r"\n", re.DOTALL)
LEARNED_ROLE = "assistant"
# A conversation longer than this many characters is rendered in several parts, cut between messages.
PART_CHARS = 4_000_000
PARTS = "part int, n_turns long, formatted string, loss array<struct<start:int,length:int>>"


def escape(text: str) -> str:
    """Put one more backslash into every control string, so that none is left."""
    return _PLAIN.sub(r"\1\\\2", text) if "<" in text or "[" in text else text


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text) if "\\" in text else text


def _name(role: str) -> str:
    """A role on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role(name: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(name))


def fold(events: Iterator[tuple]) -> Iterator[tuple]:
    """(conversation, role, text) of every final message, from events in order."""
    place, cut, taken = None, None, None
    role, pieces = None, None
    for conv, message, seq, kind, who, text in events:
        if place != (conv, message):
            if pieces is not None:
                yield place[0], role, "".join(pieces)
            if place is None or place[0] != conv:
                cut = None
            elif taken is not None:
                cut = taken if cut is None else max(cut, taken)
            place, taken, pieces = (conv, message), None, None
        if cut is not None and (seq is None or seq < cut):
            continue
        if kind == "regenerate":
            pieces, taken = None, seq
            continue
        if kind == "turn" and pieces is not None:
            yield conv, role, "".join(pieces)
            pieces = None
        if pieces is None:
            role, pieces = who, []
        if kind == "edit":
            pieces = []
        pieces.append(text or "")
    if pieces is not None:
        yield place[0], role, "".join(pieces)


def render(messages: Iterator[tuple], part_chars: int = PART_CHARS) -> Iterator[tuple]:
    """(conversation, part, messages, formatted text, spans that the loss covers)."""
    conv, part, turns, size, out, loss = None, 0, 0, 0, [], []
    for key, role, text in messages:
        if turns and (key != conv or size >= part_chars):
            yield conv, part, turns, "".join(out), loss
            part, turns, size, out, loss = (part + 1 if key == conv else 0), 0, 0, [], []
        conv = key
        head, body = f"{OPEN}{_name(role or '')}\n", escape(text)
        if role == LEARNED_ROLE:
            loss.append({"start": size + len(head), "length": len(body)})
        out += (head, body, CLOSE, "\n")
        turns, size = turns + 1, size + len(head) + len(body) + len(CLOSE) + 1
    if turns:
        yield conv, part, turns, "".join(out), loss


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType], text: int | None = None,
             most: int = PART_CHARS) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded size; ``text`` is the position of the column that counts."""
    held, size = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)

    for row in rows:
        held.append(row)
        size += 100 + (len(row[text]) if text is not None else 0)
        if size >= most:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def format_conversations(events: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """Rendered text of every conversation: conv_id, part, n_turns, formatted, loss.

    ``loss`` lists the spans of ``formatted``, in characters, that a model learns: the texts of the
    assistant. A null text is empty, a null role too; a null message or seq sorts first; events
    with a null conv_id form one conversation. Equal events all count. A conversation without
    messages gives no row. Other columns are ignored. All parts of a conversation leave the same
    task, in order.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    key = events.schema["conv_id"]
    ordered = (events.select("conv_id", "message", "seq", "kind", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "message", "seq", "kind", "role", "text"))
    names = ["conv_id", "part", "n_turns", "formatted", "loss"]
    spans = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))
    types = [to_arrow_type(key.dataType), pa.int32(), pa.int64(), pa.string(), spans]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(render(fold(_rows(batches)), part_chars), names, types, text=3)

    return ordered.mapInArrow(run, f"conv_id {key.dataType.simpleString()}, {PARTS}")


def read_back(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every message of a rendered text."""
    return [(_role(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _digests(parts: Iterator[tuple]) -> Iterator[tuple]:
    conv = None
    for key, part, _, formatted, loss in parts:
        if part == 0:
            if conv is not None:
                yield (*conv, turns, said.hexdigest(), learned_chars, learned.hexdigest(), chars)
            conv, turns, chars, learned_chars = (key,), 0, 0, 0
            said, learned = hashlib.sha256(), hashlib.sha256()
        for role, text in read_back(formatted):
            said.update(f"{role}\n{text}\n".encode())
            turns += 1
        for span in loss:
            text = unescape(formatted[span["start"]:span["start"] + span["length"]])
            learned.update(text.encode())
            learned_chars += len(text)
        chars += len(formatted)
    if conv is not None:
        yield (*conv, turns, said.hexdigest(), learned_chars, learned.hexdigest(), chars)


def conversation_digests(parts: DataFrame) -> DataFrame:
    """Per conversation, lengths and SHA-256 digests of what its rendered parts say when read back.

    Takes the result of :func:`format_conversations` as it comes, with each conversation's parts in order.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    key = parts.schema["conv_id"]
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [to_arrow_type(key.dataType), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(_digests(_rows(batches)), names, types)

    return parts.mapInArrow(run, f"conv_id {key.dataType.simpleString()}, n_turns long, turns_sha256 string, "
                                 "loss_chars long, loss_sha256 string, formatted_chars long")


def turn_events(turns: DataFrame) -> DataFrame:
    """The event log of finished conversations (conv_id, turn, role, text): one event per turn."""
    return turns.select("conv_id", F.col("turn").alias("message"), F.lit(0).alias("seq"), F.lit("turn").alias("kind"),
                        "role", "text")
