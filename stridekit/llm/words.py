"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Words are runs of bytes other than ASCII white space, with A-Z lowered. The hash is a
polynomial modulo 2**64 over random values of the bytes: running sums over a whole
buffer give that of every word without a loop. Two of n different words share a hash
with a chance of about n**2 / 2**65.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

PART_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses
BLANKS = b" \t\n\x0b\x0c\r"


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all others."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
IS_BLANK = np.isin(np.arange(256), list(BLANKS))
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def _hashes(buffer: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a buffer that begins and ends with a blank, and their starts."""
    data = np.frombuffer(buffer.lower(), np.uint8)
    edges = np.flatnonzero(np.diff(IS_BLANK[data].view(np.int8)))
    starts, ends = edges[::2], edges[1::2]  # the blank before a word, and its last byte
    sums = np.cumsum(BYTE_VALUES[data] * _power(BASE, len(data)), dtype=np.uint64)
    return mixed((sums[ends] - sums[starts]) * _power(pow(BASE, -1, 1 << 64), len(data))[starts]), starts


def _parts(text: bytes) -> Iterator[bytes]:
    """Cut a very long text after white space, into parts of about PART_BYTES."""
    start = 0
    while len(text) - start > PART_BYTES:
        ends = [e for b in BLANKS if (e := text.find(b, start + PART_BYTES)) >= 0]
        if not ends:
            break
        yield text[start:min(ends)]
        start = min(ends)
    yield text[start:]


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, in order, and the number of words of each text."""
    found, counts, held = [], np.zeros(len(texts), np.int64), []

    def settle() -> None:
        if held:
            hashes, starts = _hashes(b" " + b" ".join(part for _, part in held) + b" ")
            ends = np.cumsum([len(part) + 1 for _, part in held])
            per_part = np.diff(np.searchsorted(starts, ends), prepend=0)
            np.add.at(counts, [i for i, _ in held], per_part)
            found.append(hashes)
            held.clear()

    size = 0
    for i, text in enumerate(texts):
        for part in _parts(text):
            if size + len(part) > PART_BYTES:
                settle()
                size = 0
            held.append((i, part))
            size += len(part)
    settle()
    return np.concatenate(found or [np.empty(0, np.uint64)]), counts


def as_bytes(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]
