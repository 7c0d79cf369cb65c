"""Document fingerprints from prefix polynomial hashes.

Over the UTF-8 bytes of a text, ``prefix[i]`` is the polynomial hash of the first i bytes.  The
hash of any span is then one subtraction, whatever its length, so the arrays answer whether two
spans are equal, and a binary search over lengths finds the longest extension that two positions
have in common.  Two 31-bit moduli together make a chance equality of two spans negligible.

A fingerprint is a string of 272 hexadecimal digits: 16 for the hash of the whole text, then two
for each of 128 registers.  Every span of 32 bytes falls into one register, which keeps the least
of its spans in a fixed random order.  The share of equal registers estimates the share of spans
that two texts have in common.  A text shorter than a span is one span; null counts as empty.

The arrays take about 50 bytes for each byte of the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

MODULI = ((1 << 31) - 1, (1 << 31) - 19)
BASES = (1_103_515_245, 1_566_083_941)
SPAN = 32
REGISTERS = 128
GROUP_BYTES = 1 << 20            # texts hashed together, unless a single one is longer
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _Powers:
    """Powers of a base modulo a prime, extended as longer texts come."""

    def __init__(self, base: int, prime: int):
        self.base, self.prime, self.values = base, prime, np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        while len(self.values) < n:
            step = pow(self.base, len(self.values), self.prime)
            self.values = np.concatenate([self.values, self.values * np.uint64(step)
                                          % np.uint64(self.prime)])
        return self.values[:n]


_UP = [_Powers(base, prime) for base, prime in zip(BASES, MODULI)]
_DOWN = [_Powers(pow(base, -1, prime), prime) for base, prime in zip(BASES, MODULI)]


class PrefixHashes:
    """Prefix hashes of a run of bytes, such as several texts one after another."""

    def __init__(self, data: np.ndarray):
        self.prefix = []
        for powers, prime in zip(_UP, MODULI):
            terms = (data.astype(np.uint64) + np.uint64(1)) * powers.upto(len(data))
            terms %= np.uint64(prime)
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(terms, out=sums[1:])
            self.prefix.append(sums % np.uint64(prime))

    def spans(self, starts: np.ndarray, ends: np.ndarray, modulus: int = 0) -> np.ndarray:
        """Hash of each span under one modulus, the same wherever the span lies."""
        prefix, prime = self.prefix[modulus], np.uint64(MODULI[modulus])
        shift = _DOWN[modulus].upto(len(prefix))[starts]
        return (prefix[ends] + prime - prefix[starts]) % prime * shift % prime

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each span under both moduli, as one number of 62 bits."""
        return self.spans(starts, ends) << np.uint64(31) | self.spans(starts, ends, 1)

    def common_extension(self, left: np.ndarray, right: np.ndarray,
                         limit: np.ndarray) -> np.ndarray:
        """How many bytes, at most ``limit``, agree from each pair of positions on."""
        low, high = np.zeros_like(limit), limit.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            equal = self.hashes(left, left + middle) == self.hashes(right, right + middle)
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        return low


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and the offsets where each begins and ends."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return (np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data and ends[-1] else
            np.empty(0, np.uint8)), ends - ends[0]


def _groups(ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of consecutive texts of about GROUP_BYTES together."""
    first = 0
    while first < len(ends) - 1:
        last = int(np.searchsorted(ends, ends[first] + GROUP_BYTES, "right")) - 1
        yield first, (last := max(last, first + 1))
        first = last


def _fingerprints(data: np.ndarray, ends: np.ndarray) -> list[str]:
    hashes, n = PrefixHashes(data), len(ends) - 1
    lengths = np.diff(ends)
    whole = hashes.hashes(ends[:-1], ends[1:])
    # Starts of all spans: every position with a whole span left in its text, or the text's own.
    counts = np.where(lengths > 0, np.maximum(lengths - SPAN + 1, 1), 0)
    text = np.repeat(np.arange(n), counts)
    starts = ends[text] + np.arange(len(text)) - (np.cumsum(counts) - counts)[text]
    order = hashes.spans(starts, np.minimum(starts + SPAN, ends[text + 1])) * _MIX
    order ^= order >> np.uint64(32)
    order *= _MIX
    register = text * REGISTERS + (order >> np.uint64(57)).astype(np.int64)
    least = np.full(n * REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(least, register, order << np.uint64(7))
    values = np.where(least == np.iinfo(np.uint64).max, 0,
                      (least * _MIX >> np.uint64(40)) % np.uint64(255) + np.uint64(1))
    rows = values.astype(np.uint8).reshape(n, REGISTERS)
    return [f"{int(a):016x}{b.tobytes().hex()}" for a, b in zip(whole, rows)]


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Fingerprint of each text."""
    data, ends = _bytes(texts)
    return pa.array([x for a, b in _groups(ends)
                     for x in _fingerprints(data[ends[a]:ends[b]], ends[a:b + 1] - ends[a])],
                    pa.string())


@F.arrow_udf(DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """Estimated share of common spans of two fingerprinted texts, from 0 to 1."""
    a, b = (np.array([np.frombuffer(bytes.fromhex(x), np.uint8) for x in side.to_pylist()])
            .reshape(-1, 8 + REGISTERS) for side in (left, right))
    same_text = (a[:, :8] == b[:, :8]).all(axis=1)
    a, b = a[:, 8:], b[:, 8:]
    filled = np.maximum(((a > 0) | (b > 0)).sum(axis=1), 1)
    return pa.array(np.where(same_text, 1.0, ((a == b) & (a > 0)).sum(axis=1) / filled))


@F.arrow_udf(LongType())
def common_start(left: pa.Array, right: pa.Array) -> pa.Array:
    """How many bytes two texts have in common from their start."""
    (a, a_ends), (b, b_ends) = _bytes(left), _bytes(right)
    found = []
    for first, last in _groups(a_ends + b_ends):
        x, y = a_ends[first:last + 1], b_ends[first:last + 1]
        hashes = PrefixHashes(np.concatenate([a[x[0]:x[-1]], b[y[0]:y[-1]]]))
        limit = np.minimum(np.diff(x), np.diff(y))
        found.append(hashes.common_extension(x[:-1] - x[0], y[:-1] - y[0] + x[-1] - x[0], limit))
    return pa.array(np.concatenate([*found, np.empty(0, np.int64)]))
