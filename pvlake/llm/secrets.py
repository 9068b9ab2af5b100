"""Secret scans with a trigram inverted index.

Each rule's regular expression is turned into a Boolean query over
trigrams that any match must contain. A task indexes each batch of texts it
reads: it goes through the texts' trigrams once and enters each one that some
query names in its posting list, a bitmap over the batch's texts. Intersecting and uniting the lists leaves candidate
texts, and only those are searched with the expression itself. A rule
without mandatory trigrams searches every text. Indexing batches where they
are read needs no shuffle and bounds the index by the batch.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _constants as ops
from re import _parser as parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from pvlake.llm import words

SPAN = "struct<kind:string,start:int,end:int>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and the least length of the whole match or of one group."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=8, group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]+", least=32),
)

# Published formats of tokens and keys.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abeprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + FORMAT_RULES


def _strings(parts) -> list[set[str] | None]:
    """The expression as a row of pieces: each the strings it can be, or None if they are too many."""
    out: list[set[str] | None] = []
    for op, value in parts:
        if op is ops.LITERAL:
            out.append({chr(value).lower()})
        elif op is ops.SUBPATTERN:
            out += _strings(value[3])
        elif op is ops.BRANCH:
            whole = [_joined(_strings(branch)) for branch in value[1]]
            out.append(None if None in whole else set().union(*whole))
        elif op is ops.MAX_REPEAT and value[:2] == (0, 1) and (whole := _joined(_strings(value[2]))):
            out.append(whole | {""})
        elif op is ops.MAX_REPEAT and value[0] == value[1] == 1:
            out += _strings(value[2])
        else:
            out.append(None)
    return out


def _joined(pieces: list[set[str] | None]) -> set[str] | None:
    """All strings of a row of pieces, if each is known and they are few."""
    whole = {""}
    for piece in pieces:
        if piece is None or len(whole) * len(piece) > 64:
            return None
        whole = {a + b for a in whole for b in piece}
    return whole


def trigram_query(pattern: str) -> list[list[set[str]]]:
    """Trigrams that any match contains, in lower case: all clauses hold, each if one of its sets does.

    No clauses: the pattern has no mandatory trigrams.
    """
    clauses, run = [], []
    for piece in [*_strings(parser.parse(pattern)), None]:
        if piece is not None and (whole := _joined([*run, piece])) is not None:
            run = [whole]
            continue
        if run and min(map(len, run[0])) >= 3:
            clauses.append([{s[i : i + 3] for i in range(len(s) - 2)} for s in sorted(run[0])])
        run = [piece] if piece is not None else []
    return clauses


def postings(texts: pa.Array, names: list[str]) -> dict[str, np.ndarray]:
    """For each trigram of ``names``, which texts contain it. One beyond ASCII is known by its bytes, three at a time."""
    grams = {name: [name.encode()[i : i + 3] for i in range(len(name.encode()) - 2)] for name in names}
    rows = {gram: row for row, gram in enumerate(sorted({g for own in grams.values() for g in own}), 1)}
    row_of = np.zeros(1 << 24, np.uint16)
    for gram, row in rows.items():
        row_of[int.from_bytes(gram, "little")] = row
    held = np.zeros((len(rows) + 1, len(texts)), bool)
    done = 0
    for part in words.in_pieces(texts):
        data, offsets = words.column_bytes(part)
        data = data.astype(np.uint32)
        row = row_of[data[:-2] | data[1:-1] << 8 | data[2:] << 16]
        at = np.flatnonzero(row)
        text = np.searchsorted(offsets, at, "right") - 1
        whole = at + 3 <= offsets[text + 1]
        held[row[at[whole]], done + text[whole]] = True
        done += len(part)
    return {name: np.all([held[rows[gram]] for gram in own], axis=0) for name, own in grams.items()}


def _search(rule: Rule, text: str) -> list[tuple[int, str, int]]:
    found = re.finditer(rule.pattern, text, re.ASCII)
    return [(m.start(), rule.kind, m.end()) for m in found if len(m[rule.group]) >= rule.least]


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """All secrets in a text: kind, start and end (exclusive) in code points.

    Sorted by start, then by the rules' order. Matches are leftmost and do
    not overlap within a kind; ones that are too short are dropped. Null and
    empty texts have none.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    names = sorted({t for query in queries for clause in query for option in clause for t in option})

    @F.arrow_udf(f"array<{SPAN}>")
    def scan(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        index = postings(pc.ascii_lower(texts), names)
        spans: list[list] = [[] for _ in range(len(texts))]
        for order, (rule, query) in enumerate(zip(rules, queries)):
            hits = np.ones(len(texts), bool)
            for clause in query:
                hits &= np.any([np.all([index[t] for t in option], axis=0) for option in clause], axis=0)
            for i in np.flatnonzero(hits):
                spans[i] += [(start, order, kind, end) for start, kind, end in _search(rule, texts[i].as_py())]
        rows = [[{"kind": k, "start": a, "end": b} for a, _, k, b in sorted(found)] for found in spans]
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array(rows, pa.list_(kind))

    return scan(text)


def without(text: str, spans: list[tuple[int, int]], mark: str) -> str:
    """The text with every span (start, end), sorted by start, replaced by ``mark``."""
    parts, at = [], 0
    for start, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans become one mark."""

    @F.arrow_udf("string")
    def clean(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = zip(texts, found.to_pylist())
        return pa.array([
            without(text.as_py(), [(s["start"], s["end"]) for s in own], mark) if own else text.as_py() for text, own in rows
        ], pa.string())

    return clean(text, spans)


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
