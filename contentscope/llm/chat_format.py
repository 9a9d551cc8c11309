"""Conversations as training text that can be read back exactly.

A template marks where each turn begins and ends. A deterministic parser reads
rendered text back, and the turns it finds are compared with the source. Where
they differ, a text holds something that the parser takes for a mark. There
each mark gets a backslash, until the parser finds the source's turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Turn numbers that share a part of a conversation. Longer conversations have several parts.
PART_TURNS = 512
#: Characters after which a part is continued in a further row.
ROW_CHARS = 1 << 20

#: How turns of known roles begin and end. An assistant's turn begins with a space, which no mark does.
ROLE_MARKS = {"user": ("[INST]", "[/INST]"), "system": ("[SYS]", "[/SYS]"), "assistant": ("", "</s>")}
#: Turns of any other role also name it: ``[TURN] role [SAYS] text [/TURN]``.
OTHER_MARKS = ("[TURN]", "[SAYS]", "[/TURN]")

_MARKS = sorted({m for pair in ROLE_MARKS.values() for m in pair if m} | set(OTHER_MARKS))
_MARK = re.compile(r"(\\*)(" + "|".join(map(re.escape, _MARKS)) + ")")
_ROLE_OF = {opening: role for role, (opening, _) in ROLE_MARKS.items() if opening}


@dataclass(frozen=True)
class Turn:
    role: str
    text: str


def escape(text: str) -> str:
    """A backslash more before each mark."""
    return _MARK.sub(r"\\\1\2", text)


def unescape(text: str) -> str:
    """A backslash less before each mark that has any."""
    return _MARK.sub(lambda m: m[1][1:] + m[2], text)


def render(turn: Turn, escaped: bool = False) -> tuple[str, int, int]:
    """A turn under the template, and where its text begins and ends in it."""
    role, text = (escape(turn.role), escape(turn.text)) if escaped else (turn.role, turn.text)
    if turn.role in ROLE_MARKS:
        head, tail = ROLE_MARKS[turn.role]
        head = f"{head} "
    else:
        head, tail = f"{OTHER_MARKS[0]} {role} {OTHER_MARKS[1]} ", OTHER_MARKS[2]
    return f"{head}{text} {tail}", len(head), len(head) + len(text)


def _between_spaces(inside: str) -> str | None:
    return unescape(inside[1:-1]) if len(inside) > 1 and inside[0] == inside[-1] == " " else None


def parse(text: str) -> list[Turn] | None:
    """The turns of a rendered text; None if it doesn't follow the template."""
    found, end = [], 0  # each mark with what stands before it
    for mark in _MARK.finditer(text):
        if not mark[1]:
            found.append((text[end:mark.start(2)], mark[2]))
            end = mark.end()
    if end < len(text):
        return None
    turns, pieces = [], iter(found)
    for inside, mark in pieces:
        role: str | None = "assistant"
        closing = ROLE_MARKS["assistant"][1]
        if not inside:
            role, closing = _ROLE_OF.get(mark), ROLE_MARKS.get(_ROLE_OF.get(mark, ""), OTHER_MARKS[1:])[1]
            if mark == OTHER_MARKS[0]:
                named, says = next(pieces, ("", ""))
                role = _between_spaces(named) if says == OTHER_MARKS[1] else None
            inside, mark = next(pieces, ("", ""))
        said = _between_spaces(inside)
        if role is None or said is None or mark != closing:
            return None
        turns.append(Turn(role, said))
    return turns


def format_turns(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """The rendered turns, and the stretches of them that an assistant says: those to learn from.

    Raises an error if even escaped texts can't be read back, which no text does.
    """
    escaped: set[int] = set()
    while True:
        pieces = [render(turn, i in escaped) for i, turn in enumerate(turns)]
        text = "".join(piece for piece, _, _ in pieces)
        if parse(text) == turns:
            break
        conflicting = {i for i, turn in enumerate(turns) if i not in escaped and parse(pieces[i][0]) != [turn]}
        if not conflicting:
            raise ValueError("the template can't be read back")
        escaped |= conflicting
    spans, at = [], 0
    for turn, (piece, start, end) in zip(turns, pieces):
        if turn.role == "assistant":
            spans.append((at + start, at + end))
        at += len(piece)
    return text, spans


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _format(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Turns sorted by conversation and part to rows of formatted text."""
    key: tuple | None = None
    row = held = 0
    turns: list[Turn] = []
    done: list[tuple] = []

    def finish() -> None:
        nonlocal row, held
        if turns:
            text, spans = format_turns(turns)
            done.append((*key, row, len(turns), text, [{"start": a, "end": b} for a, b in spans]))
        row, held = row + 1, 0
        turns.clear()

    for batch in batches:
        for conversation, part, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if key != (conversation, part):
                finish()
                key, row = (conversation, part), 0
            turns.append(Turn(role, text))
            held += len(text)
            if held >= ROW_CHARS:
                finish()
        yield _batch(done, schema)
        done.clear()
    finish()
    yield _batch(done, schema)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Training text of conversations, from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns conv_id, part, row, n_turns, text, and ``learned``: the stretches
    ``start`` to ``end`` of the text (in characters) that an assistant says. A
    conversation is one row, unless its turn numbers pass a multiple of
    ``PART_TURNS`` or its text is longer than ``ROW_CHARS``; its rows follow
    each other by ``part`` and ``row``. So the longest conversation is spread
    over tasks, and none is held in memory.

    Turns with equal numbers are ordered by role and text, repeated rows are
    repeated turns, and null turn numbers come first. Null roles and texts are
    empty, and null ids are a conversation. Other columns are not read; an empty
    table gives no rows.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    rows = turns.select("conv_id", F.floor(F.col("turn") / PART_TURNS).alias("part"), "turn",
                        *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    rows = (rows.repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "turn", "role", "text")
            .select("conv_id", "part", "role", "text"))
    schema = (f"conv_id {rows.schema[0].dataType.simpleString()}, part long, row long, n_turns long, text string, "
              "learned array<struct<start: long, end: long>>")
    empty = rows.sparkSession.createDataFrame([], schema)
    arrow = to_arrow_schema(empty.schema)
    return rows.mapInArrow(lambda batches: _format(batches, arrow), schema)


def _digest(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Formatted rows sorted by conversation to one row for each conversation."""
    current: tuple | None = None
    n_turns = learned_chars = chars = 0
    all_turns = learned = hashlib.sha256()
    done: list[tuple] = []

    def finish() -> None:
        if current:
            done.append((*current, n_turns, all_turns.hexdigest(), learned_chars, learned.hexdigest(), chars))

    for batch in batches:
        for conversation, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
            if current != (conversation,):
                finish()
                current, n_turns, learned_chars, chars = (conversation,), 0, 0, 0
                all_turns, learned = hashlib.sha256(), hashlib.sha256()
            turns = parse(text)
            if turns is None:
                raise ValueError(f"conversation {conversation} doesn't follow the template")
            n_turns += len(turns)
            chars += len(text)
            for turn in turns:
                all_turns.update(f"{turn.role}\n{turn.text}\n".encode())
            for span in spans:
                said = unescape(text[span["start"]:span["end"]])
                learned_chars += len(said)
                learned.update(said.encode())
        yield _batch(done, schema)
        done.clear()
    finish()
    yield _batch(done, schema)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What ``format_conversations`` wrote, read back: one row for each conversation.

    ``turns_sha256`` is that of role, newline, text and newline of each turn,
    ``loss_sha256`` and ``loss_chars`` are those of all that an assistant says,
    and ``formatted_chars`` counts the formatted text. A digest takes a
    conversation's text in order, so each is read by one task, row by row.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    kind = formatted.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    arrow = to_arrow_schema(formatted.sparkSession.createDataFrame([], schema).schema)
    rows = (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part", "row")
            .select("conv_id", "text", "learned"))
    return rows.mapInArrow(lambda batches: _digest(batches, arrow), schema)
