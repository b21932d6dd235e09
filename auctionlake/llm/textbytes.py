"""Vectorised work on the UTF-8 bytes of many texts at once, for use inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are handled in slices of about this many bytes, so that temporaries stay in the cache.
SLICE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Word separators: space, tab, line feed, vertical tab, form feed, carriage return.
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_SOLID = ~_SEPARATOR
#: Characters of words without punctuation: ASCII digits and letters, and all non-ASCII characters.
WORD_CHARACTERS = np.zeros(256, dtype=bool)
for _first, _last in ((48, 57), (65, 90), (97, 122), (128, 255)):
    WORD_CHARACTERS[_first:_last + 1] = True

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = np.ones((2, 1), dtype=np.uint64)


def _base_powers(n: int) -> np.ndarray:
    """Powers 0 to n of the hash base and of its inverse, modulo 2**64."""
    global _powers
    if _powers.shape[1] <= n:
        size = max(n + 1, 2 * SLICE_BYTES)
        steps = np.ones((2, size), dtype=np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, _BASE_INVERSE
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit hashes of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return values ^ (values >> np.uint64(32))


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cuts a string column into runs of whole texts of about SLICE_BYTES.

    Yields (index of the first text, bytes of the run, offsets of its texts).
    A null counts as an empty text; one long text is a run of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, raw[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def word_spans(data: np.ndarray, offsets: np.ndarray, characters: np.ndarray = _SOLID) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of the texts begins and ends; characters tells which bytes words are made of."""
    n = len(data)
    solid = np.zeros(n + 2, dtype=bool)
    solid[1:-1] = characters[data]
    begins = solid[1:-1] & ~solid[:-2]
    ends = solid[1:-1] & ~solid[2:]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < n)]
    begins[inner] = solid[inner + 1]
    ends[inner - 1] = solid[inner]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def _span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of spans of bytes, from one running sum over all of them."""
    power = _base_powers(len(data))
    running = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * power[0, :len(data)], out=running[1:])
    return mixed((running[end] - running[begin]) * power[1, begin])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, A-Z in lower case, and where each text's words begin.

    Words are runs of bytes other than white space. The second array has one
    entry more than there are texts.
    """
    begin, end = word_spans(data, offsets)
    return _span_hashes(_LOWER[data], begin, end), np.searchsorted(begin, offsets)


def line_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of all lines that have words: hashes, numbers of words, line numbers, and where each text's lines begin.

    Lines end at line feeds and are numbered from 0 in their text, blank ones included.
    """
    word, _ = word_spans(data, offsets)
    owner = np.searchsorted(offsets, word, side="right") - 1
    feeds = np.flatnonzero(data == 10)
    after = np.searchsorted(feeds, word)
    first = np.ones(len(word), dtype=bool)
    first[1:] = (after[1:] != after[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(first)
    owner, after = owner[at], after[at]
    edges = np.concatenate([[-1], feeds, [len(data)]])
    begin = np.maximum(edges[after] + 1, offsets[owner])
    end = np.minimum(edges[after + 1], offsets[owner + 1])
    return (_span_hashes(data, begin, end), np.diff(np.append(at, len(word))),
            after - np.searchsorted(feeds, offsets)[owner], np.searchsorted(owner, np.arange(len(offsets))))


def distinct_per_text(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of each text's span, end to end, and their new bounds."""
    values = values.copy()
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[a:b].sort()
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    starts = bounds[:-1]
    new[starts[starts < bounds[1:]]] = True
    kept = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(new, out=kept[1:])
    return values[new], kept[bounds]
