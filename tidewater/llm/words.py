"""Words, word hashes and word-window hashes of whole Arrow text columns, in numpy.

The functions work on the bytes of many texts at once, so a Spark task handles
millions of words without a Python step per word. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words are runs of bytes other than blank and the control characters 9 to 13.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Words of letters and digits only: any other ASCII character parts words.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

#: An odd base has an inverse modulo 2**64, so a hash can be moved to position 0.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Texts are handled in slices of about this many bytes, whatever the batch holds.
SLICE_BYTES = 1 << 20

_powers: dict[str, np.ndarray] = {}


class Words(NamedTuple):
    """data: bytes of all texts; starts, ends: of each word; first: of each text its first word, then the word count."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        """Of each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in consecutive parts of about size bytes of text; a longer text is a part of its own."""
    if not batch.num_rows:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    before = np.cumsum(lengths, dtype=np.int64) - lengths
    cuts = np.flatnonzero(np.diff(before // size)) + 1
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the n + 1 offsets between them."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def split_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    data, offsets = text_bytes(texts)
    inside = word_bytes[data]
    parted = np.zeros(len(data) + 1, dtype=bool)
    parted[offsets] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    starts = np.flatnonzero(after & (~before | parted))
    ends = np.flatnonzero(before & (~after | parted))
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n - 1) modulo 2**64; kept by the worker, since every slice needs them."""
    kept = _powers.get(str(base))
    if kept is None or len(kept) < n:
        factors = np.full(1 << max(18, n.bit_length()), base, dtype=np.uint64)
        factors[0] = 1
        kept = _powers[str(base)] = np.cumprod(factors, dtype=np.uint64)
    return kept[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread each hash over all 64 bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hashes of spans of values, from one running sum."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:], dtype=np.uint64)
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(values) + 1)[starts])


def word_hashes(words: Words) -> np.ndarray:
    return span_hashes(BYTE_VALUES[words.data], words.starts, words.ends)


def window_starts(words: Words, n: int) -> np.ndarray:
    """First words of all windows of n consecutive words that lie within one text."""
    room = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(len(words.starts))
    return np.flatnonzero(room >= n)


def window_hashes(hashes: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    return span_hashes(hashes, starts, starts + n)


def plain_texts(texts: pa.Array) -> Iterator[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    data, offsets = text_bytes(texts)
    whole = data.tobytes()
    return (whole[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True))
