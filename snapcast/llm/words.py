"""Hashes of the words in Arrow string columns, computed for a whole batch at once.

A word is a run of characters other than ASCII white space. Words are compared by 64-bit hashes, so
two different words are taken for one with a chance of about one in 10^19 per pair.
"""

from __future__ import annotations

import ctypes

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
# Hashing takes about 50 bytes for each byte of text, so it goes on in shorter steps.
HASHED_BYTES = 1 << 18
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the input reaches every bit of the output."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and where each text starts (one entry more than texts).
    A null is an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[starts[0] : starts[-1]], starts - starts[0]


def chunks(starts: np.ndarray, size: int = CHUNK_BYTES):
    """Ranges of whole texts with about ``size`` bytes each; a longer text is a range of its own."""
    first = 0
    while first < len(starts) - 1:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + size, "right")) - 1)
        yield first, last
        first = last


def slices(texts: pa.Array, size: int = CHUNK_BYTES):
    """``texts`` in parts of about ``size`` bytes, each text counting as half a kilobyte more, so that what is computed from a part stays
    small however long or many the texts are."""
    starts = text_bytes(texts)[1]
    for first, last in chunks(starts + 512 * np.arange(len(starts)), size):
        yield texts.slice(first, last - first)


def return_memory() -> None:
    """Give freed memory back to the system, as far as its C library can: Spark goes on using a worker for other jobs."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def span_hashes(letters: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A hash of each stretch of ``letters`` from one position in ``at`` to the next; zeros do not count."""
    lengths = np.diff(at, append=len(letters))
    powers = np.full(int(lengths.max()), FACTOR)
    powers[0] = 1
    place = np.arange(at[0], len(letters)) - np.repeat(at, lengths)
    return mixed(np.add.reduceat(letters[at[0] :] * np.multiply.accumulate(powers)[place], at - at[0]))


def word_hashes(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in text order, and the index of each text's first word (one entry more
    than texts). ``lower`` maps A-Z to a-z first. Nulls and blank texts have no words."""
    data, starts = text_bytes(texts)
    hashes, counts = [], [np.zeros(1, np.int64)]
    for first, last in chunks(starts, HASHED_BYTES):
        part, edges = data[starts[first] : starts[last]], starts[first : last + 1] - starts[first]
        inside = ~SPACES[part]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        borders = edges[:-1][edges[:-1] < len(part)]
        begins[borders] |= inside[borders]
        at = np.flatnonzero(begins)
        if len(at):
            letters = (LOWER[part] if lower else part).astype(np.uint64) + np.uint64(1)
            letters *= inside
            hashes.append(span_hashes(letters, at))
        counts.append(np.diff(np.searchsorted(at, edges)))
    return np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), np.cumsum(np.concatenate(counts))


def followed(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` words, by its first word. Runs may cross texts; the caller
    leaves those out."""
    runs = hashes[: max(0, len(hashes) - length + 1)].copy()
    for k in range(1, length):
        runs = runs * FACTOR + hashes[k : k + len(runs)]
    return mixed(runs)
