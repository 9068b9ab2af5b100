"""Document fingerprints by one-permutation MinHash, in Spark's own expressions.

Each shingle of five words is hashed once. The hash's leading bits choose
one of BINS bins, and each bin keeps its least hash. Bins that stay empty
copy a filled bin picked by a hash of their own number (optimal
densification), so equal gaps are filled alike in all texts. A fingerprint
stores the low eight bits of every bin, packed into longs; the likeness of
two fingerprints is corrected for bits that agree by chance.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE = 5
BIN_BITS = 8
BINS = 1 << BIN_BITS
# Low-order bits kept of each bin, and bins in one packed long.
KEPT_BITS = 8
PER_LONG = 64 // KEPT_BITS
# Bins tried for an empty one before all filled bins are compared.
TRIES = 8

SPACES = " \t\n\x0b\f\r"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _bin(code: Column) -> Column:
    return F.shiftrightunsigned(code, 64 - BIN_BITS)


def _joined(a: Column, b: Column, apart: int) -> Column:
    """Hash a[i] with b[i + apart] for every i that has both."""
    count = F.size(b) - apart
    return F.zip_with(F.slice(a, 1, count), F.slice(b, apart + 1, count), lambda x, y: F.xxhash64(x, y))


def shingle_hashes(text: Column) -> Column:
    """Hashes of all five-word shingles; a shorter text is one shingle, and null counts as empty.

    Words are lower-case and parted by ASCII white space.
    """
    tokens = F.split(F.trim(F.lower(F.coalesce(text, F.lit(""))), F.lit(SPACES)), f"[{SPACES}]+")

    def shingles(words: Column) -> Column:
        fives = _let(_joined(words, words, 1), lambda two: _joined(_joined(two, two, 2), words, SHINGLE - 1))
        return F.when(F.size(words) < SHINGLE, F.array(F.xxhash64(words))).otherwise(fives)

    return _let(F.transform(tokens, lambda word: F.xxhash64(word)), shingles)


def _densified(least: Column) -> Column:
    """Every bin's value, for the least hashes of the filled bins."""

    def fill(filled: Column, bins: Column) -> Column:
        def pick(own: Column, number: Column) -> Column:
            tries = [F.get(bins, F.pmod(F.xxhash64(number, F.lit(i)), F.lit(BINS)).cast("int")) for i in range(TRIES)]
            nearest = F.array_min(F.transform(filled, lambda v: F.struct(F.xxhash64(number, _bin(v)), v.alias("value"))))
            return F.coalesce(own, *tries, nearest["value"])

        return F.transform(bins, pick)

    def spread(filled: Column, numbers: Column) -> Column:
        find = lambda number: F.get(filled, (F.array_position(numbers, number) - 1).cast("int"))
        return F.transform(F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long")), find)

    return _let(least, lambda m: _let(_let(F.transform(m, _bin), lambda n: spread(m, n)), lambda bins: fill(m, bins)))


def fingerprint(text: Column) -> Column:
    """The packed fingerprint of a text: an array of longs. Equal texts have equal ones."""
    ordered = F.sort_array(shingle_hashes(text))
    first = lambda codes: F.filter(codes, lambda v, i: (i == 0) | (_bin(v) != _bin(F.get(codes, i - 1))))


    def packed(bins: Column, at: Column) -> Column:
        kept = [F.get(bins, at + i).bitwiseAND(F.lit((1 << KEPT_BITS) - 1)) for i in range(PER_LONG)]
        return reduce(lambda word, low: F.shiftleft(word, KEPT_BITS).bitwiseOR(low), kept)

    starts = F.sequence(F.lit(0), F.lit(BINS - PER_LONG), F.lit(PER_LONG))
    pack = lambda bins: F.transform(starts, lambda at: packed(bins, at))
    return _let(_densified(_let(ordered, first)), pack)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of shingles that two fingerprinted texts have in common, 0 to 1."""

    def differing(x: Column) -> Column:
        for shift in (4, 2, 1):  # gather each byte's bits in its lowest one
            x = x.bitwiseOR(F.shiftrightunsigned(x, shift))
        return F.bit_count(x.bitwiseAND(F.lit(0x0101010101010101)))

    apart = F.aggregate(F.zip_with(a, b, lambda x, y: differing(x.bitwiseXOR(y))), F.lit(0), lambda n, d: n + d)
    chance = 1 / (1 << KEPT_BITS)
    return F.greatest(F.lit(0.0), (1 - apart / BINS - chance) / (1 - chance))


def as_hex(packed: Column) -> Column:
    """A fingerprint as lowercase hex, two digits a bin."""
    return F.lower(F.array_join(F.transform(packed, lambda x: F.lpad(F.hex(x), 16, "0")), ""))
