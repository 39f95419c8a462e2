"""Hashes of words and word shingles, for whole batches of texts at a time."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
BLOCK_BYTES = 1 << 20

_rng = np.random.default_rng(20)
_BYTE_VALUE = _rng.integers(0, 2 ** 64, 256, np.uint64)
for _upper in range(65, 91):  # A-Z count as a-z
    _BYTE_VALUE[_upper] = _BYTE_VALUE[_upper + 32]
_PLACE_FACTOR = _rng.integers(0, 2 ** 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15 | 3
_IS_BLANK = np.zeros(256, bool)
_IS_BLANK[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


_UP, _DOWN = powers(BASE, BLOCK_BYTES + 1), powers(pow(BASE, -1, 2 ** 64), BLOCK_BYTES + 1)


def word_hashes(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word of ``data``; words also end at ``cuts``."""
    word = ~_IS_BLANK[data]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = word[cuts]
    ends[cuts - 1] = word[cuts - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = (_UP, _DOWN) if len(data) <= BLOCK_BYTES else (
        powers(BASE, len(data) + 1), powers(pow(BASE, -1, 2 ** 64), len(data) + 1))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[:len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[begins]) * down[begins]), begins


def _long_text(data: np.ndarray) -> np.ndarray:
    """Word hashes of one long text, block by block, each cut at a blank."""
    out, at = [], 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        if end < len(data):
            blanks = np.flatnonzero(_IS_BLANK[data[at:end]])
            if len(blanks):
                end = at + int(blanks[-1]) + 1
            else:
                rest = np.flatnonzero(_IS_BLANK[data[end:]])
                end = end + int(rest[0]) + 1 if len(rest) else len(data)
        out.append(word_hashes(data[at:end], np.array([], np.int64))[0])
        at = end
    return np.concatenate(out)


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of ``texts`` in blocks of whole texts: the first text's
    number, the hashes, and where each text's words start and the last's end."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        last = min(last, len(texts))
        block, cuts = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        if len(block) > BLOCK_BYTES:
            hashes = _long_text(block)
            yield first, hashes, np.array([0, len(hashes)])
        else:
            hashes, begins = word_hashes(block, cuts)
            yield first, hashes, np.searchsorted(begins, cuts)
        first = last


def shingles(words: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of ``width`` words; fewer words make one shorter run."""
    width = min(width, len(words))
    n = len(words) - width + 1 if width else 0
    out = np.full(n, width, np.uint64)
    for k in range(width):
        out += words[k:k + n] * _PLACE_FACTOR[k]
    return mixed(out)


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, in order."""
    for _, words, starts in text_blocks(texts):
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            yield np.unique(shingles(words[a:b], width))
