"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Executors tokenise whole Arrow batches instead of looping over words in
Python: one table lookup per byte finds the words, and a prefix sum of a
polynomial gives each word's hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Everything but space, tab, line feed, vertical tab, form feed and return.
NOT_SPACE = ~np.isin(_BYTES, [32, 9, 10, 11, 12, 13])
#: Digits, ASCII letters and every byte of a character beyond ASCII.
LETTERS_AND_DIGITS = (
    ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
)

_BASE = 0x9E3779B97F4A7C15
_CHUNK = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least n of each."""
    size = max(_CHUNK * 2, 1 << max(n - 1, 1).bit_length())
    if size not in _tables:
        _tables.clear()
        _tables[size] = (_powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size))
    return _tables[size]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and where each text starts; nulls count as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(raw: np.ndarray, first_byte: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of all texts start and end; none goes on into the next text."""
    inside = word_bytes[raw]
    before = np.zeros(len(raw) + 1, bool)
    before[1:] = inside
    after = np.zeros(len(raw) + 1, bool)
    after[:-1] = inside
    cuts = first_byte[(first_byte > 0) & (first_byte < len(raw))]
    before[cuts] = False
    after[cuts] = False
    return np.flatnonzero(inside & ~before[:-1]), np.flatnonzero(inside & ~after[1:]) + 1


def word_hashes(texts: pa.Array, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts, and each text's first word.

    A word is a longest run of bytes marked in ``word_bytes``; only A-Z are
    lower-cased. The second array has one more entry than there are texts.
    """
    raw, first_byte = text_bytes(texts)
    starts, ends = word_spans(raw, first_byte, word_bytes)
    return span_hashes(raw, starts, ends), np.searchsorted(starts, first_byte)


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the lower-cased bytes of each span; spans are in order and don't overlap."""
    low = _LOWER[raw]
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + _CHUNK)))
        begin, end = starts[at], ends[to - 1]
        power, inverse = _power_tables(int(end - begin) + 1)
        total = np.zeros(end - begin + 1, np.uint64)
        np.cumsum((low[begin:end].astype(np.uint64) + np.uint64(1)) * power[: end - begin], out=total[1:])
        s, e = starts[at:to] - begin, ends[at:to] - begin
        hashes[at:to] = (total[e] - total[s]) * inverse[s]
        at = to
    return mix(hashes)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words, whatever text they lie in."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, length, np.uint64)
    for j in range(length):
        out = out * np.uint64(_BASE) + words[j : j + n]
    return mix(out)
