"""Word shingles of a text as 64-bit hashes, computed with array operations.

Words are lower-cased in A-Z and parted by ASCII white space. A text is hashed
as one polynomial over its bytes; the hash of any run of words is then a
difference of two prefix sums, so the cost does not depend on the shingle size.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(0, 2**64, 256, dtype=np.uint64)
#: Words hashed at once, which bounds the memory that a very long text takes.
_BLOCK_WORDS = 50_000
#: Bytes of short texts that are hashed as one text.
_TOGETHER_BYTES = 1 << 17
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _grow_powers(size: int) -> None:
    global _powers, _inverses
    if len(_powers) < size:
        _powers, _inverses = (
            np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(2 * size, base, np.uint64), dtype=np.uint64)])
            for base in (_BASE, _BASE_INVERSE))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def _run_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words of a text, given as bytes with one space between words."""
    _grow_powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers[: len(data)], out=sums[1:])
    spaces = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], spaces + 1])[: len(spaces) + 2 - size]
    ends = np.concatenate([spaces, [len(data)]])[size - 1:]
    return mix((sums[ends] - sums[starts]) * _inverses[starts])


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words of a UTF-8 text.

    A text of fewer words has its whole sequence as its one shingle; one
    without words, or null, has none.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    size = min(size, len(words))
    blocks = [_run_hashes(np.frombuffer(b" ".join(words[i: i + _BLOCK_WORDS + size - 1]), np.uint8), size)
              for i in range(0, len(words) - size + 1, _BLOCK_WORDS)]
    return np.unique(np.concatenate(blocks))


def _short_sets(texts: Sequence[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sets of some short texts, hashed as one text without the runs that cross their borders; and the sets' sizes."""
    data = np.frombuffer(b" ".join([*texts, b""]).lower(), np.uint8)
    space = _IS_SPACE[data]
    begins = ~space
    begins[1:] &= space[:-1]
    borders = np.cumsum([0, *(len(text) + 1 for text in texts)])
    firsts = np.searchsorted(np.flatnonzero(begins), borders)
    n = np.diff(firsts)
    if not firsts[-1]:
        return np.empty(0, np.uint64), n
    kept = ~space
    kept[1:] |= ~space[:-1]
    data = np.where(space[kept], np.uint8(32), data[kept])[:-1]
    hashes = np.zeros(firsts[-1], np.uint64)
    runs = _run_hashes(data, size) if len(hashes) >= size else hashes[:0]
    hashes[: len(runs)] = runs
    runs = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    for i in np.flatnonzero((n > 0) & (n < size)):
        hashes[firsts[i]] = shingle_set(texts[i], size)[0]
    inside = np.arange(len(hashes)) - np.repeat(firsts[:-1], n) < np.repeat(runs, n)
    hashes, ends = hashes[inside], np.cumsum([0, *runs])
    for a, b in zip(ends.tolist(), ends[1:].tolist()):
        hashes[a:b].sort()
    new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    new[ends[:-1][runs > 0]] = True
    return hashes[new], np.diff(np.concatenate([[0], np.cumsum(new)])[ends])


def shingle_sets(texts: Sequence[bytes | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``shingle_set`` of each text, one after another, and where each begins (and the last ends)."""
    sets, sizes = [np.empty(0, np.uint64)], [np.zeros(1, np.int64)]
    start = held = 0
    for i, text in enumerate([*texts, None]):
        length = len(text or b"")
        if i == len(texts) or held + length > _TOGETHER_BYTES:
            if start < i:
                found, counts = _short_sets([t or b"" for t in texts[start:i]], size)
                sets.append(found)
                sizes.append(counts)
            start, held = i, 0
        if length > _TOGETHER_BYTES:
            sets.append(shingle_set(text, size))
            sizes.append(np.array([len(sets[-1])]))
            start = i + 1
        else:
            held += length
    return np.concatenate(sets), np.cumsum(np.concatenate(sizes))
