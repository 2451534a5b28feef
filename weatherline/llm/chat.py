"""Rebuild conversations from their event logs and render them for training.

A log holds whole messages, streamed pieces, edits and regenerations. Spark
brings the events of a conversation together in sequence order, and tasks fold
them one after the other into final messages, so that a task holds the messages
of one conversation and never its log. The template marks turns with control
strings; the same strings inside texts are escaped, which reading back undoes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>"
# Strings that the template or common chat formats give a meaning of their own.
CONTROL_STRINGS = (TURN, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
                   "<|im_start|>", "<|im_end|>", "<|endoftext|>")
_CONTROL_START = re.compile("(?=" + "|".join(map(re.escape, CONTROL_STRINGS)) + ")(.)", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_PLAIN = {"\\": "\\", ":": "", "n": "\n"}

FORMATTED_SCHEMA = "conv_id BIGINT, n_turns BIGINT, formatted STRING, loss_spans ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>"


def escape(text: str) -> str:
    r"""Double backslashes, then break every control string with ``\:`` after its first character."""
    return _CONTROL_START.sub(r"\1\\:", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: _PLAIN[m[1]], text)


def render(messages: list[tuple[str, str]]) -> tuple[str, list[dict[str, int]]]:
    """The formatted text, and the spans of it on which a model is trained: the assistant's texts."""
    parts, spans, at = [], [], 0
    for role, text in messages:
        head = TURN + escape(role).replace("\n", "\\n") + "\n"
        body = escape(text)
        if role == "assistant":
            spans.append({"start": at + len(head), "stop": at + len(head) + len(body)})
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) of each turn of a formatted text."""
    turns = [turn.removesuffix(END).split("\n", 1) for turn in formatted.split(TURN)[1:]]
    return [(unescape(role), unescape(text)) for role, text in turns]


def apply_event(messages: dict[int | None, list], kind: str | None, message: int | None,
                role: str | None, text: str | None) -> None:
    """Change the messages so far, which are [role, pieces of text] by number.

    message: a whole message, which replaces an earlier one of its number.
    delta: a further piece. edit: the text anew, which drops all later messages,
    as they answered the old text. regenerate: drops the text, of which pieces
    follow again, and all later messages. An unknown kind counts as a message.
    """
    if kind in ("edit", "regenerate"):
        for later in [m for m in messages if m is not None and message is not None and m > message]:
            del messages[later]
    entry = messages.setdefault(message, ["", []])
    entry[0] = role if role is not None else entry[0]
    if kind != "delta":
        entry[1].clear()
    if kind != "regenerate":
        entry[1].append(text or "")


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    done: list[dict] = []
    messages: dict[int | None, list] = {}
    conversation = previous = None
    size = 0

    def finished() -> dict:
        ordered = sorted(messages.items(), key=lambda m: (m[0] is not None, m[0] or 0))
        formatted, spans = render([(role, "".join(pieces)) for _, (role, pieces) in ordered])
        return {"conv_id": conversation, "n_turns": len(messages), "formatted": formatted, "loss_spans": spans}

    def batch() -> pa.RecordBatch:
        span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
        return pa.RecordBatch.from_pylist(done, schema=pa.schema([
            ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("formatted", pa.string()), ("loss_spans", pa.list_(span))]))

    for events in batches:
        for event in zip(*(events.column(c).to_pylist() for c in ("conv_id", "seq", "kind", "message", "role", "text"))):
            if previous is not None and event[0] != conversation:
                done.append(finished())
                size += len(done[-1]["formatted"])
                messages = {}
                if size > 1 << 22:
                    yield batch()
                    done, size = [], 0
            if event != previous:  # an event that was delivered twice counts once
                apply_event(messages, *event[2:])
            conversation, previous = event[0], event
    if previous is not None:
        done.append(finished())
        yield batch()


def format_conversations(events: DataFrame) -> DataFrame:
    """One formatted text for each conversation of an event log.

    ``events``: conv_id, seq, kind, message (the number of the message in its
    conversation), role, text. Returns conv_id, n_turns, formatted and
    loss_spans (code point positions in formatted). Null texts and roles are
    empty; events with a null conv_id form one conversation. Events with the
    same sequence number apply in the order of kind and text. Other columns
    are ignored.
    """
    columns = [F.col("conv_id").cast("bigint").alias("conv_id"), F.col("seq").cast("bigint").alias("seq"), "kind",
               F.col("message").cast("bigint").alias("message"), "role", "text"]
    return (events.select(*columns).repartition("conv_id")
            .sortWithinPartitions("conv_id", "seq", "message", "kind", "role", "text")
            .mapInArrow(_fold, FORMATTED_SCHEMA))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conv_id, formatted, spans in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_spans"))):
            turns, trained = hashlib.sha256(), hashlib.sha256()
            messages = read_back(formatted)
            for role, text in messages:
                turns.update(f"{role}\n{text}\n".encode())
            learned = [unescape(formatted[s["start"]:s["stop"]]) for s in spans]
            for text in learned:
                trained.update(text.encode())
            rows.append((conv_id, len(messages), turns.hexdigest(), sum(map(len, learned)), trained.hexdigest(), len(formatted)))
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What reading back formatted conversations gives: digests of all turns and of the text under the loss mask."""
    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        _digests, "conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING, "
                  "formatted_chars BIGINT")
