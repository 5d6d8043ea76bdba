"""Chat transcripts as one marked-up text whose turns can be read back exactly.

A turn is written as ``### role:``, its text on the following lines, and a
closing ``</turn>`` line. Where a text itself holds one of these marks, the mark
gets a backslash in front, and reading takes one backslash away again.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastats.llm.words import map_batches

_MARK = re.compile(r"(\\*)(### |</turn>)")
_TURN = re.compile(r"### ([^\n]*):\n((?:[^\\#<\n]++|\\++(?:### |</turn>)?+|#(?!## )|<(?!/turn>)|\n(?!</turn>\n))*+)\n</turn>\n")


def unescape(text: str) -> str:
    return _MARK.sub(lambda m: m[1][1:] + m[2], text)


def render(role: str, text: str) -> str:
    """Mark up a turn as it is."""
    return f"### {role}:\n{text}\n</turn>\n"


def parse(rendered: str) -> list[tuple[str, str]] | None:
    """The (role, text) turns of a marked-up transcript, or None where it breaks the grammar."""
    turns, at = [], 0
    while at < len(rendered):
        turn = _TURN.match(rendered, at)
        if turn is None:
            return None
        try:
            turns.append((json.loads(f'"{turn[1]}"'), unescape(turn[2])))
        except ValueError:
            return None
        at = turn.end()
    return turns


def format_turn(role: str, text: str) -> tuple[str, int]:
    """Marked-up turn and where its text begins; the content is escaped until the turn reads back as it was."""
    name, body = role, text
    rendered = render(name, body)
    while parse(rendered) != [(role, text)]:
        escaped = _MARK.sub(r"\\\1\2", text), json.dumps(role, ensure_ascii=False)[1:-1]
        if (body, name) == escaped:
            raise ValueError(f"turn cannot be marked up reversibly: {role!r}")
        body, name = escaped
        rendered = render(name, body)
    return rendered, len(name) + 6


def format_turns(conversations: DataFrame) -> DataFrame:
    """Each turn of ``conversations`` (conv_id, turn, role, text) as marked-up text.

    Returns conv_id, turn, ``formatted``, and ``loss_start`` and ``loss_chars``:
    the part of ``formatted`` to train on, which is the text of assistant turns
    (0 characters for others). The turns of a conversation, put together by
    ``turn``, are its transcript. Null roles and texts count as empty; repeated
    rows stay; other columns are dropped.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles = [r or "" for r in batch.column("role").to_pylist()]
            made = [format_turn(r, t or "") for r, t in zip(roles, batch.column("text").to_pylist())]
            loss = [len(f) - at - 9 if r == "assistant" else 0 for r, (f, at) in zip(roles, made)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), pa.array([f for f, _ in made], pa.string()),
                 pa.array([at for _, at in made], pa.int64()), pa.array(loss, pa.int64())],
                ["conv_id", "turn", "formatted", "loss_start", "loss_chars"])

    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    return map_batches(rows, run, "conv_id long, turn long, formatted string, loss_start long, loss_chars long")


def transcript_digests(formatted: DataFrame) -> DataFrame:
    """Read marked-up turns back and digest each conversation.

    Per conversation: ``n_turns``; ``turns_sha256`` over role and text of each
    turn, each followed by a newline; ``loss_chars`` and ``loss_sha256`` of the
    text to train on, read back; ``formatted_chars``. Turns with the same number
    come in the order of their marked-up text. A conversation is hashed as its
    turns stream by, so its length does not matter to memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done = None, []

        def close():
            done.append((now[0], now[1], now[2].hexdigest(), now[3], now[4].hexdigest(), now[5]))

        def rows() -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            columns = list(zip(*done)) or [()] * len(kinds)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            for conv, text, at, n in zip(*(batch.column(c).to_pylist() for c in
                                           ("conv_id", "formatted", "loss_start", "loss_chars"))):
                if now is None or now[0] != conv:
                    if now is not None:
                        close()
                    now = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                (role, said), = parse(text)
                learnt = unescape(text[at:at + n])
                now[1] += 1
                now[2].update(f"{role}\n{said}\n".encode())
                now[3] += len(learnt)
                now[4].update(learnt.encode())
                now[5] += len(text)
            yield rows()
            done.clear()
        if now is not None:
            close()
            yield rows()

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return map_batches(ordered, run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                   "loss_sha256 string, formatted_chars long")
