"""Common lines against a plain count over all documents."""

from __future__ import annotations

import random
import uuid
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

from pvlake.llm.line_runs import SPACES, LineRuns
from tests.llm.texts import ODD, prose, table

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def plain_drop(docs: list[tuple[int | None, str | None]], documents: int, chars: int) -> list[tuple]:
    """doc_id, kept text, number of lines and of dropped lines for each row."""
    key = lambda line: line.strip(SPACES).translate(LOWER)
    count, last = Counter(), {}
    place = lambda doc_id: -1 if doc_id is None else doc_id
    for doc_id, text in docs:
        for line in {key(line) for line in (text or "").split("\n")}:
            count[line] += 1
            last[line] = max(last.get(line, -1), place(doc_id))
    out = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        gone = [len(key(l)) >= chars and count[key(l)] >= documents and last[key(l)] > place(doc_id) for l in lines]
        kept = "\n".join(line for line, is_gone in zip(lines, gone) if not is_gone)
        out.append((doc_id, kept, len(lines), sum(gone)))
    return sorted(out, key=str)


def found(rows) -> list[tuple]:
    return sorted(((r.doc_id, r.kept, r.n_lines, r.n_dropped) for r in rows.collect()), key=str)


def lined_texts(n: int) -> list[str]:
    """Made-up texts that share lines, spelled with other case and padding."""
    rng = random.Random(5)
    shared = [prose(i, 6) for i in range(12)] + ["É" * 20, "é" * 20, "É" * 19, "x" * 19, "x" * 20]
    spell = [str.upper, str.title, lambda s: f" \t{s}\r", lambda s: s, lambda s: f"{s}\x0b"]
    own = lambda i: [prose(100 * i + j, 5) for j in range(rng.randint(0, 4))]
    return ["\n".join(own(i) + [rng.choice(spell)(rng.choice(shared)) for _ in range(rng.randint(0, 5))]) for i in range(n)]


def test_drops_what_a_plain_count_finds_in_batches(spark):
    texts = lined_texts(90) + ODD + ["\n".join(["the same line in one document"] * 5)] + ["\n" * 50000]
    docs = table(spark, texts)
    runs = LineRuns(spark, f"t{uuid.uuid4().hex}")
    for batch in range(5):
        runs.add(docs.where(docs.doc_id % 5 == batch), batch)
    assert runs.runs() == [(0, 3), (4, 4)]
    expected = plain_drop(list(enumerate(texts)), 3, 20)
    kept = runs.drop_common(docs)
    runs.discard()
    assert runs.runs() == [] and found(kept) == expected
    assert sum(dropped for *_, dropped in expected) > 50


def test_opened_again_it_goes_on_and_skips_what_it_has(spark):
    texts = lined_texts(60)
    docs, name = table(spark, texts), f"t{uuid.uuid4().hex}"
    LineRuns(spark, name).add(docs.where("doc_id < 30"), 0)
    again = LineRuns(spark, name)
    again.add(docs.where("doc_id < 30"), 0)
    again.add(docs.where("doc_id >= 30"), 1)
    assert found(again.drop_common(docs)) == plain_drop(list(enumerate(texts)), 3, 20)


def test_repeated_and_missing_ids(spark):
    line = "a line that is long enough"
    rows = [(None, line), (None, line), (1, line), (7, f"{line}\n-"), (7, f"{line}\n-"), (7, line.upper()), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    runs = LineRuns(spark, f"t{uuid.uuid4().hex}")
    runs.add(docs, 0)
    assert found(runs.drop_common(docs)) == plain_drop(rows, 3, 20)


def test_no_documents(spark):
    runs = LineRuns(spark, f"t{uuid.uuid4().hex}")
    runs.add(table(spark, []), 0)
    assert runs.drop_common(table(spark, [])).count() == 0
