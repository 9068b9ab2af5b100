"""Mixing, token counts, chat formatting and web-archive derivatives."""

from __future__ import annotations

import gzip
import json
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pvlake.llm import chat, jobs, mixing, token_counts, web_archive, words
from tests.llm.texts import ODD, prose, table


def plain_targets(sizes: dict) -> dict:
    """Share out words by weight; hand on what exceeds twice a source's size until nothing does."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full: dict = {}
    while True:
        rest = 1.5 * sum(sizes.values()) - sum(full.values())
        open_ = [s for s in order if s not in full]
        share = {s: rest * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = [s for s in open_ if share[s] > 2 * sizes[s]]
        if not over:
            return full | share
        full |= {s: 2 * sizes[s] for s in over}


def test_targets_and_taken_words(spark):
    texts = [prose(i, 20 + 37 * i % 900) for i in range(200)] + ODD
    docs = table(spark, texts).withColumn("size", mixing.word_count("text"))
    sizes = Counter()
    for row in docs.collect():
        assert row.size == len((row.text or "").encode().split())
        sizes[row.source] += row.size
    targets = mixing.source_targets(docs)
    found = {row.key: row.target for row in targets.collect()}
    plain = plain_targets(dict(sizes))
    assert found == pytest.approx({"" if s is None else f"={s}": t for s, t in plain.items()})

    mixed = mixing.mix(mixing.place(docs), targets).select("shard", "slot", "block", "key", "doc_id", "offset", "n_words", "text")
    rows = mixed.collect()
    assert sorted(rows) == sorted(mixing.mix(mixing.place(docs.repartition(5)), targets).select(*mixed.columns).collect())
    taken, by_source = Counter(), Counter()
    for row in rows:
        taken[row.doc_id] += row.n_words
        by_source[row.key] += row.n_words
        assert len(row.text.encode().split()) == row.n_words <= mixing.BLOCK_WORDS
    assert all(taken[row.doc_id] <= 2 * row.size for row in docs.collect())
    assert all(abs(by_source[key] - target) <= 0.5 for key, target in found.items())
    parts = {(row.doc_id, row.block): row.text for row in rows}
    twice = next(row for row in docs.collect() if taken[row.doc_id] == 2 * row.size > 300)
    assert "".join(text for (doc, _), text in sorted(parts.items()) if doc == twice.doc_id) == twice.text


def test_small_sources_and_sources_without_words(spark, scratch):
    rows = [(i, prose(i, 100), f"s{i}") for i in range(5)] + [(8, None, "none"), (9, "", "none"), (10, " ", None), (11, prose(1, 130), "t")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    found = jobs.source_mixture(spark, scratch).collect()
    assert len(found) == len(rows)
    assert all(row.taken == round(row.target) for row in found) and sum(row.taken for row in found) > 900


def test_taken_words_are_counted_in_the_mixed_texts(spark, scratch, monkeypatch):
    table(spark, [prose(i, 20 + 37 * i % 900) for i in range(50)] + ODD).write.parquet(f"{scratch}/documents.parquet")
    rows = jobs.source_mixture(spark, scratch).collect()
    assert len(rows) == 50 + len(ODD) and sum(row.taken for row in rows) > sum(row.size for row in rows)
    mix = mixing.mix
    monkeypatch.setattr(mixing, "mix", lambda *args: mix(*args).withColumn("text", F.lit("one")))
    parts = jobs.source_mixture(spark, scratch).collect()
    assert 0 < sum(row.taken for row in parts) < sum(row.taken for row in rows) / 10


def test_permutation_is_one_to_one():
    for n in (1, 2, 7, 100, 1000):
        out = mixing.permute(np.arange(n), np.full(n, n), np.full(n, 5))
        assert sorted(out.tolist()) == list(range(n))
    assert (np.diff(out) == 1).sum() < 20


def test_words_longer_than_a_piece(monkeypatch):
    texts = ["aa bb " + "z" * 100, "z" * 100 + "bb"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.array([0, len(texts[0]), len(data)])
    whole = words.hash_words(data, offsets, words.SPACES)[0]
    monkeypatch.setattr(words, "PIECE", 16)
    assert words.hash_words(data, offsets, words.SPACES)[0].tolist() == whole.tolist()
    assert len(set(whole.tolist())) == 4


def test_histogram_answers_every_limit(spark):
    lengths = [0, 1, 1, 5, 1023, 1024, 1025, 5000, 5000, 70_000, None]
    rows = token_counts.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long")).collect()
    lengths = [n or 0 for n in lengths]
    assert sorted(row.n_tokens for row in rows) == sorted(set(lengths))
    for row in rows:
        short = [n for n in lengths if n <= row.n_tokens]
        assert (row.documents, row.documents_up_to, row.tokens_up_to, row.tokens_cut) == (
            lengths.count(row.n_tokens), len(short), sum(short), sum(min(n, row.n_tokens) for n in lengths)
        )
        assert row.share_up_to == pytest.approx(len(short) / len(lengths))
    assert token_counts.length_histogram(spark.createDataFrame([], "n_tokens long")).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_token_counts_of_odd_texts(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    other = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    other.encode_special_tokens = True
    texts = [*ODD, " " * 100_000, prose(1, 2000), "<|endoftext|>"]
    texts += [" " * 1_000_000 + "word", " " * 3_000_000, "a" + "\n " * 700 + "b" + "\u3000" * 1000 + "\tc", "\x1c" * 2000 + "d"]
    count = token_counts.token_count(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    rows = table(spark, texts).select("doc_id", count("text").alias("n")).orderBy("doc_id").collect()
    assert [row.n for row in rows] == [len(other.encode(t or "", add_special_tokens=False).ids) for t in texts]


# Made-up chat events.
EVENTS = [
    (1, 3, "delta", 2, None, "Hel"), (1, 1, "message", 1, "user", "Hi <|end|> &amp; &lt;|"), (1, 2, "message", 2, "assistant", ""),
    (1, 4, "delta", 2, None, "lo"), (1, 5, "regenerate", 2, None, ""), (1, 6, "delta", 2, None, "Bye <|start|>"),
    (1, 7, "edit", 1, None, "Edited <|end|>\n & <"), (1, 8, "message", 3, "assistant", None), (1, 9, "message", 4, None, "x"),
    (None, 1, "delta", 1, "odd\nrole", "text"), (2, 1, "message", 1, "assistant", "é|>"),
]


def test_chat_round_trip(spark):
    log = spark.createDataFrame(EVENTS, "conv_id long, seq int, event string, message int, role string, text string")
    done = chat.format_conversations(log.withColumn("formatted", F.lit("extra")))
    rows = done.select("conv_id", chat.turns(F.col("formatted")).alias("turns"),
                       chat.learned_text(F.col("formatted"), F.col("loss")).alias("learned")).collect()
    found = {row.conv_id: ([tuple(t) for t in row.turns], row.learned) for row in rows}
    assert found == {
        1: ([("user", "Edited <|end|>\n & <"), ("assistant", "Bye <|start|>"), ("assistant", ""), ("", "x")], "Bye <|start|>"),
        None: ([("odd\nrole", "text")], ""), 2: ([("assistant", "é|>")], "é|>"),
    }
    assert chat.format_conversations(log.limit(0)).count() == 0


# A made-up page.
PAGE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n<!DOCTYPE html><title>A &amp; B</title><style>p{}</style>"
    b"<script>var t='</p>';</script><p>One <b>two</b></p><!-- <a href='no'> --><a href=\"/x?a=1&amp;b=2\">three</a> 1 < 2"
)


def test_derivatives_refer_to_their_source(spark):
    headers = {"WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://a.example/p/", "WARC-Date": "2024-01-01T00:00:00Z"}
    rows = [(1, headers, PAGE, "extra"), (2, None, None, None), (3, {}, b"no header", "x")]
    source = spark.createDataFrame(rows, "page_id long, headers map<string,string>, block binary, type string")
    out = web_archive.derivatives(source).select("*", web_archive.as_record().alias("record")).collect()
    assert len(out) == 6
    about, text = (next(r for r in out if r.page_id == 1 and r.type == kind) for kind in ("metadata", "conversion"))
    assert bytes(text.block).decode() == "A & B\nOne two\nthree 1 < 2"
    for row in (about, text):
        assert row.headers["WARC-Refers-To"] == "<urn:uuid:1>" and row.headers["WARC-Date"] == headers["WARC-Date"]
        assert row.headers["WARC-Payload-Digest"] == web_archive.digest(PAGE.partition(b"\r\n\r\n")[2])
        assert row.headers["WARC-Block-Digest"] == web_archive.digest(bytes(row.block))
        assert bytes(row.record).startswith(b"WARC/1.1\r\n") and bytes(row.record).endswith(bytes(row.block) + b"\r\n\r\n")
    page = json.loads(bytes(about.block))
    assert page["source"] == headers and page["title"] == "A & B" and page["links"] == ["http://a.example/x?a=1&b=2"]


def _derived(head: str, body: bytes) -> tuple[dict, str]:
    about, text = web_archive.derive({}, f"HTTP/1.1 200 OK\r\n{head}\r\n\r\n".encode() + body)
    return json.loads(about["block"]), text["block"].decode()


# The same rules as plain expressions, which take quadratic time on broken pages.
HIDDEN = re.compile(r"<!--.*?-->|<(script|style|noscript|template)\b.*?</\1\s*>|<!doctype[^>]*>", re.I | re.S)
TITLE = re.compile(r"<title[^>]*>(.*?)</title", re.I | re.S)
LINK = re.compile(r"""<a\b[^>]*?\bhref\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
PIECES = ["<!--", "-->", "<script", "</script >", "<style>", "</STYLE>", "<!doctype html", ">", "<title", "</title>", "<a ", "<A", "href=",
          'href = "', "href='", '"', "'", "x", " ", "b=1", "<p>", "<", "é\n"]


def test_pages_are_read_as_the_expressions_say():
    rng = random.Random(4)
    for _ in range(3000):
        page = "".join(rng.choice(PIECES) for _ in range(rng.randint(1, 25)))
        title = TITLE.search(page)
        assert web_archive.shown_part(page) == HIDDEN.sub(" ", page)
        assert web_archive.page_title(page) == (" ".join(title[1].split()) if title else None)
        assert web_archive.page_links(page) == [link.strip("\"'") for link in LINK.findall(page)], page


@pytest.mark.parametrize("piece", ["<!--", "<script>", "<title>", "<title ", "<a ", "<a href=\"", "<!doctype ", "<p "])
def test_pages_that_never_close_take_linear_time(piece):
    began = time.process_time()
    web_archive.derive({}, b"HTTP/1.1 200 OK\r\n\r\n" + piece.encode() * (2_000_000 // len(piece)))
    assert time.process_time() - began < 20


def test_repeated_headers_are_kept():
    about, _ = _derived("Set-Cookie: a=1\r\nLink: </x>\r\nSet-Cookie: b=2", b"")
    assert about["http_headers"] == [["Set-Cookie", "a=1"], ["Link", "</x>"], ["Set-Cookie", "b=2"]]


def test_chunked_and_compressed_bodies_are_decoded():
    page = f"<p>{prose(1, 3000)}</p><a href='http://a.example/'>é</a>".encode()
    packed = gzip.compress(page)
    chunks = lambda data: b"".join(b"%X;x=y\r\n%s\r\n" % (len(data[i : i + 999]), data[i : i + 999]) for i in range(0, len(data), 999))
    plain = _derived("A: b", page)[1]
    for head, body, payload in (
        ("Transfer-Encoding: chunked", chunks(page) + b"0\r\n\r\n", page),
        ("content-encoding: GZIP", packed, packed),
        ("Transfer-Encoding: chunked\r\nContent-Encoding: gzip", chunks(packed) + b"0\r\nA: b\r\n\r\n", packed),
        ("Transfer-Encoding: chunked\r\nContent-Encoding: gzip", page, page),  # decoded when it was stored
    ):
        about, text = _derived(head, body)
        assert text == plain and about["links"] == ["http://a.example/"]
        assert about["payload_digest"] == web_archive.digest(payload) and about["payload_length"] == len(payload)
    cut = _derived("Content-Encoding: gzip", packed[: len(packed) // 2])[1]
    assert len(cut) > len(plain) / 3 and plain.startswith(cut)
