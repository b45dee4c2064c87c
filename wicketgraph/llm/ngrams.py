"""Which byte n-grams occur in a text, as a sparse or dense 0/1 vector of fixed size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Bytes looked at together, which bounds the memory that a very long text takes.
_BLOCK_BYTES = 1 << 20
#: Texts scored by one matrix product.
_BATCH = 64


class NgramPresence:
    """Presence of the n-grams of 1 to ``longest`` bytes (4 at most), hashed into ``1 << bits`` positions."""

    def __init__(self, longest: int, bits: int) -> None:
        self.longest, self.bits = longest, bits
        self.size = 1 << bits

    def mark(self, text: bytes, row: np.ndarray) -> None:
        """Set the positions of the text's n-grams in ``row`` to 1."""
        for start in range(0, len(text), _BLOCK_BYTES):
            data = np.frombuffer(text[start: start + _BLOCK_BYTES + self.longest - 1], np.uint8).astype(np.uint32)
            codes = data
            for n in range(1, self.longest + 1):
                hashed = (codes + np.uint32(n * 0x3C6EF372)) * np.uint32(0x9E3779B1)
                row[(hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x85EBCA77) >> np.uint32(32 - self.bits)] = 1
                codes = (codes[:-1] << np.uint32(8)) | data[n:]

    def positions(self, texts: Iterable[bytes]) -> Iterator[np.ndarray]:
        row = np.zeros(self.size, np.uint8)
        for text in texts:
            self.mark(text, row)
            found = np.flatnonzero(row).astype(np.int32)
            row[found] = 0
            yield found

    def products(self, texts: list[bytes], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Matrix product of the texts' 0/1 rows with ``weights``, and the number of ones in each row."""
        rows = np.zeros((_BATCH, self.size), np.float32)
        weights = np.column_stack([weights, np.ones(self.size)]).astype(np.float32)
        products = []
        for start in range(0, len(texts), _BATCH):
            some = texts[start: start + _BATCH]
            rows[: len(some)] = 0
            for row, text in zip(rows, some):
                self.mark(text, row)
            products.append(rows[: len(some)] @ weights)
        both = np.concatenate(products) if products else np.zeros((0, weights.shape[1]), np.float32)
        return both[:, :-1].astype(np.float64), both[:, -1].astype(np.float64)


def utf8(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of the texts of an Arrow column; null is empty."""
    return [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]
