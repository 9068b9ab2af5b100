"""Hashes of words and word n-grams for whole Arrow batches of texts at once.

The functions run inside tasks. They work on the UTF-8 bytes of a column
without making a Python object per word, a bounded piece at a time, so that
memory follows the batch and not the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes hashed at once.
PIECE = 1 << 19

_STEP = np.uint64(0x9E3779B97F4A7C15)
BYTE_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base^2 ... modulo 2^64, n of them."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


UP = powers(int(_STEP), PIECE + 1)
DOWN = powers(pow(int(_STEP), -1, 2**64), PIECE + 1)

# Byte classes: ASCII white space; and everything but ASCII letters, digits and non-ASCII bytes.
SPACES = np.zeros(256, bool)
SPACES[[32, 9, 10, 11, 12, 13]] = True
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def column_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and each text's start (one more entry closes the last)."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def in_pieces(texts: pa.Array, size: int = PIECE) -> Iterator[pa.Array]:
    """The texts in slices of about ``size`` bytes, at least one text each, so that work arrays stay small."""
    ends = np.cumsum(np.asarray(pc.binary_length(texts).fill_null(0), np.int64)) if len(texts) else np.zeros(1)
    at = 0
    while at < len(texts) or at == 0:
        done = ends[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(ends, done + size, "right")))
        yield texts.slice(at, upto - at)
        at = upto


def hash_words(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's 64-bit hash, and the index of each text's first word (one more entry at the end).

    Words are runs of bytes outside the class ``gaps``; no word crosses two texts.
    """
    inside = ~gaps[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    hashes = np.empty(len(first), np.uint64)
    done = 0
    while done < len(first):
        at = first[done]
        upto = max(done + 1, int(np.searchsorted(last, at + PIECE, "right")))
        if last[done] - at > PIECE:
            hashes[done] = _long_word(data[at : last[done]])
        else:
            codes = BYTE_CODES[data[at : last[upto - 1]]]
            codes *= UP[: len(codes)]
            sums = np.zeros(len(codes) + 1, np.uint64)
            np.cumsum(codes, out=sums[1:])
            a, b = first[done:upto] - at, last[done:upto] - at
            hashes[done:upto] = (sums[b] - sums[a]) * DOWN[a]
        done = upto
    return mix(hashes), np.searchsorted(first, offsets)


def count_words(texts: pa.Array) -> np.ndarray:
    """Words (runs without ASCII white space) in each text; null texts have none."""
    return np.concatenate([_count_piece(part) for part in in_pieces(texts)])


def _count_piece(texts: pa.Array) -> np.ndarray:
    data, offsets = column_bytes(texts)
    inside = ~SPACES[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = offsets[offsets < len(data)]
    starts[edges] = inside[edges]
    return np.diff(np.concatenate([[0], np.cumsum(starts)])[offsets])


def _long_word(word: np.ndarray) -> np.uint64:
    """The same hash for a word longer than a piece."""
    total, scale = 0, 1
    for at in range(0, len(word), PIECE):
        part = BYTE_CODES[word[at : at + PIECE]]
        total = (total + int(np.sum(part * UP[: len(part)], dtype=np.uint64)) * scale) % 2**64
        scale = scale * pow(int(_STEP), PIECE, 2**64) % 2**64
    return np.uint64(total)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of each n words in a row; entry i starts at word i. Texts are not told apart."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = out * _STEP + hashes[i : i + count]
    return mix(out)


def whole_ngrams(firsts: np.ndarray, n: int) -> np.ndarray:
    """Which entries of ``ngrams`` lie within one text, given each text's first word."""
    keep = np.ones(max(0, int(firsts[-1]) - n + 1), bool)
    for i in range(1, n):
        crossing = firsts[1:-1] - i
        keep[crossing[(crossing >= 0) & (crossing < len(keep))]] = False
    return keep
