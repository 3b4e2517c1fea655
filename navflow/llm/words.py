"""Hashing the words of many texts at once with numpy.

Texts arrive as Arrow string columns.  Their words, the runs of anything but
ASCII white space with A-Z in lower case, are found and hashed over the raw
bytes of many documents together, without a Python object for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Documents are hashed together until they hold this many bytes.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_U = np.uint64
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_NO_LETTER = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_EXACT_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_CODES = _EXACT_CODES.copy()
_CODES[65:91] = _CODES[97:123]  # A-Z hash as a-z
_powers: list[np.ndarray] = []


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _power_tables(n: int) -> list[np.ndarray]:
    if not _powers or len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES)
        _powers[:] = [np.cumprod(np.r_[_U(1), np.full(size, base, np.uint64)]) for base in (_BASE, pow(_BASE, -1, 2**64))]
    return _powers


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first document, its bytes and those of the next ones, byte offsets); null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
        yield at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        at = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, punctuation: bool = True, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and for each document the index of its first word (and the end).

    Without ``punctuation``, ASCII punctuation separates words as white space does.  Without
    ``fold_case``, A-Z differ from a-z.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    word = ~(_SPACE if punctuation else _NO_LETTER)[data]
    starts = word.copy()
    starts[1:] &= ~word[:-1]
    ends = word.copy()
    ends[:-1] &= ~word[1:]
    edge = offsets[(offsets > 0) & (offsets < len(data))]  # words never run across documents
    starts[edge] = word[edge]
    ends[edge - 1] = word[edge - 1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends)
    power, inverse = _power_tables(len(data))
    total = np.cumsum((_CODES if fold_case else _EXACT_CODES)[data] * power[: len(data)])
    total = np.concatenate([np.zeros(1, np.uint64), total])
    hashes = mixed((total[last + 1] - total[first]) * inverse[first])
    return hashes, np.searchsorted(first, offsets)


def shingle_hashes(words: np.ndarray, size: int, index: bool = False):
    """Distinct hashes of a document's runs of ``size`` words, sorted; a shorter text is one run.

    With ``index`` also the position of each run's first word.
    """
    size = min(size, len(words))
    if not size:
        return (words, np.zeros(0, np.int64)) if index else words
    n = len(words) - size + 1
    total = words[:n].copy()
    for i in range(1, size):
        total = mixed(total + _U(i)) + words[i : i + n]
    return np.unique(mixed(total), return_index=index)
