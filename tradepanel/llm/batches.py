"""Helpers for tasks that read texts as Arrow batches.

Texts differ in length by orders of magnitude, so a batch with a fixed number of
rows has no useful memory bound.  The helpers cut batches by bytes instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1_000_000


def by_bytes(batches, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``limit`` bytes of text; a longer text stands alone."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes.astype(np.int64)) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def text_list(column: pa.Array) -> list[str]:
    """The texts as Python strings, a missing text as an empty one."""
    return pc.fill_null(column, "").to_pylist()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array with a zero byte after each, and where each starts.

    The second array has one more entry than there are texts: text ``i`` lies
    in ``[starts[i], starts[i + 1] - 1)``.
    """
    texts = [text.encode() for text in text_list(column)]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"\0".join([*texts, b""]), np.uint8)
    return data, np.concatenate([[0], np.cumsum(lengths + 1)])


# An odd multiplier has an inverse modulo 2**64, so the hash of a run of symbols
# can be taken out of one running sum whatever its position.
BASE = 0x9E3779B97F4A7C15
_powers = {BASE: np.ones(1, np.uint64), pow(BASE, -1, 1 << 64): np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept for the next call."""
    have = _powers[base]
    while len(have) < n:
        have = np.concatenate([have, have * np.uint64(pow(base, len(have), 1 << 64))])
    _powers[base] = have if len(have) <= 1 << 22 else have[: 1 << 20]
    return have[:n]


def run_hashes(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each run ``symbols[starts[i]:starts[i + 1]]``, wherever it stands.

    Symbols of value zero at the end of a run do not count, so a run can
    carry its separators along.
    """
    if not len(starts):
        return np.empty(0, np.uint64)
    with np.errstate(over="ignore"):
        weighted = symbols.astype(np.uint64)
        weighted *= powers(BASE, len(symbols))
        sums = np.add.reduceat(weighted, starts)
        return mix(sums * powers(pow(BASE, -1, 1 << 64), len(symbols))[starts])


_coefficients = np.empty(0, np.uint64)


def run_keys(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Like :func:`run_hashes`, for keys that stand for the runs themselves in this process.

    Each place in a run has a random coefficient of its own, drawn when the process
    starts.  Two different runs then share a key with a probability of at most 2**-43,
    however they were made, while powers of one base fail for some long, regular runs.
    """
    global _coefficients
    if not len(starts):
        return np.empty(0, np.uint64)
    symbols, starts = symbols[starts[0] :], starts - starts[0]
    sizes = np.diff(np.append(starts, len(symbols)))
    known, longest = _coefficients, int(sizes.max())
    if len(known) < longest:
        more = np.random.default_rng().integers(0, 1 << 64, longest, np.uint64)
        known = np.concatenate([known, more])
        if len(known) <= 1 << 22:
            _coefficients = known
    place = np.arange(len(symbols)) - np.repeat(starts, sizes)
    with np.errstate(over="ignore"):
        return mix(np.add.reduceat(symbols * known[place], starts))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of each 64-bit value over all its bits."""
    with np.errstate(over="ignore"):
        h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return h ^ (h >> np.uint64(31))
