"""Chat formatting from an event log.

Logs hold what happened, not how a conversation ended: replies arrive in
pieces, users edit what they sent, and replies are generated anew. Events are
partitioned by conversation, sorted by sequence number and folded into the
final messages, which are then rendered for training. A task holds one
conversation at a time.

Events (column ``event``) refer to a message by its number:
``message`` sets its role and text, ``delta`` adds text to it, ``edit``
replaces its text, and ``regenerate`` empties it for the deltas that follow.
"""

from __future__ import annotations

import itertools

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Marks of the template. Nothing else in a rendered conversation contains "<|".
OPEN, CLOSE = "<|start|>", "<|end|>\n"
LEARNED_ROLE = "assistant"

RENDERED = "formatted string, loss array<struct<start:int,end:int>>"


def escape(text: str) -> str:
    """Make marks inside a text harmless, reversibly."""
    return text.replace("&", "&amp;").replace("<|", "&lt;|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.replace(F.replace(text, F.lit("&lt;|"), F.lit("<|")), F.lit("&amp;"), F.lit("&"))


def fold(events: list[dict]) -> list[tuple[str, str]]:
    """The final messages (role, text) of one conversation's events, by message number."""
    roles: dict[int, str] = {}
    texts: dict[int, list[str]] = {}
    for e in events:
        number, text = e["message"], e["text"] or ""
        if e["event"] == "delta":
            texts.setdefault(number, []).append(text)
        else:
            texts[number] = [text]
        if e["role"] is not None or number not in roles:
            roles[number] = e["role"] or ""
    return [(roles[n], "".join(texts[n])) for n in sorted(texts, key=lambda n: (n is not None, n))]


def render(messages: list[tuple[str, str]]) -> tuple[str, list[dict]]:
    """The formatted conversation, and where the texts to learn from stand in it."""
    parts, loss, at = [], [], 0
    for role, text in messages:
        head, body = OPEN + escape(role).replace("\n", "&nl;") + "\n", escape(text)
        at += len(head)
        if role == LEARNED_ROLE:
            loss.append({"start": at, "end": at + len(body)})
        at += len(body) + len(CLOSE)
        parts += [head, body, CLOSE]
    return "".join(parts), loss


def format_conversations(events: DataFrame) -> DataFrame:
    """Render every conversation of an event log.

    ``events`` has conv_id (long), seq, event, message, role and text; other
    columns are not read. Returns conv_id, formatted, and loss: the spans of
    ``formatted`` (code points, end exclusive) that hold the assistant's
    texts. Null texts and roles are empty; events without a conv_id form one
    conversation; repeated events apply as often as they occur. Events with
    equal ``seq`` apply by message, the one that starts it first, and then by
    event, role and text.
    """

    def conversations(batches):
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, log in itertools.groupby(rows, key=lambda row: row["conv_id"]):
            formatted, loss = render(fold(log))
            spans = pa.array([loss], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
            yield pa.RecordBatch.from_arrays(
                [pa.array([conv_id], pa.int64()), pa.array([formatted], pa.string()), spans],
                ["conv_id", "formatted", "loss"],
            )

    log = events.select(F.col("conv_id").cast("long"), "seq", "event", "message", "role", "text")
    ordered = log.repartition("conv_id").sortWithinPartitions(
        "conv_id", "seq", "message", F.col("event") != "message", "event", "role", "text"
    )
    return ordered.mapInArrow(conversations, f"conv_id long, {RENDERED}")


def turns(formatted: Column) -> Column:
    """Read a formatted conversation back: an array of (role, text)."""
    parts = F.slice(F.split(formatted, r"<\|start\|>"), 2, F.length(formatted) + 1)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substr(part, F.length(role) + 2, F.length(part) - F.length(role) - 1 - len(CLOSE))
        return F.struct(
            unescape(F.replace(role, F.lit("&nl;"), F.lit("\n"))).alias("role"), unescape(text).alias("text")
        )

    return F.transform(parts, turn)


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, in order and unescaped."""
    cut = lambda span: unescape(F.substr(formatted, span["start"] + 1, span["end"] - span["start"]))
    return F.array_join(F.transform(loss, cut), "")
