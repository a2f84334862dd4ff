"""Words of whole Arrow text columns, found and hashed with numpy.

A word is a run of bytes other than space and U+0009 to U+000D. Texts are
handled as one flat byte array per slice, so the cost is a few passes over the
bytes and no Python step per text or word. Words are known by a 64-bit
fingerprint; two of n distinct words share one with a chance of about n² / 2^65.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
_SPACES = [0x20, *range(0x09, 0x0E)]
_UPPER = np.arange(ord("A"), ord("Z") + 1)

IN_WORD = np.ones(256, bool)
IN_WORD[_SPACES] = False


def _tables() -> tuple[np.ndarray, ...]:
    """Random 64-bit values by (position modulo 64, byte): for words, words without case, lines, any bytes."""
    every = np.random.default_rng(7).integers(0, 2**64, (64, 256), np.uint64)
    lines = every.copy()
    lines[:, ord("\n")] = 0
    words = lines.copy()
    words[:, _SPACES] = 0
    folded = words.copy()
    folded[:, _UPPER] = words[:, _UPPER + 32]
    return words.ravel(), folded.ravel(), lines.ravel(), every.ravel()


_WORDS, _FOLDED, _LINES, ALL_BYTES = _tables()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch], column: str | None = "text",
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``size`` bytes of text each.

    Without ``column`` the last one counts.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column or batch.num_columns - 1]), 0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(lengths, dtype=np.int64), 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + size, "right")))
            yield batch.slice(at, to - at)
            at = to


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and the offsets of its texts in them; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values``, one per byte, over each text."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[offsets])


def segment_keys(data: np.ndarray, starts: np.ndarray, table: np.ndarray) -> np.ndarray:
    """A fingerprint for each segment, which runs from its start to the next one's."""
    if not len(starts):
        return np.empty(0, np.uint64)
    body = data[starts[0]:]
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(len(body)) - np.repeat(starts - starts[0], lengths)
    values = table[((place & 63) << 8) | body]
    if lengths.max() > 64:
        values *= (2 * (place >> 6) + 1).astype(np.uint64)
    return mix(np.add.reduceat(values, starts - starts[0]))


@dataclass
class Words:
    """The words of a slice: their text's number, byte range in the slice, and fingerprint."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, fold: bool = False, keyed: bool = True) -> Words:
    """All words in text order; ``fold`` makes A-Z equal to a-z. Without ``keyed`` there are no fingerprints."""
    inside = IN_WORD[data]
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    start = np.flatnonzero(inside & ~before)
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    text = np.searchsorted(offsets, start, "right") - 1
    key = segment_keys(data, start, _FOLDED if fold else _WORDS) if keyed else np.empty(0, np.uint64)
    return Words(text, start, end, key)


def find_lines(data: np.ndarray, offsets: np.ndarray) -> Words:
    r"""All lines, split at ``\n`` and at the ends of texts; empty last lines are left out."""
    begins = np.union1d(offsets[:-1], np.flatnonzero(data == ord("\n")) + 1)
    start = begins[begins < len(data)].astype(np.int64)
    end = np.append(start[1:], len(data))
    return Words(np.searchsorted(offsets, start, "right") - 1, start, end,
                 segment_keys(data, start, _LINES))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of ``size`` words within one text begins, and its fingerprint."""
    n = len(words.key) - size + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    at = np.flatnonzero(words.text[:n] == words.text[size - 1:])
    key = np.zeros(len(at), np.uint64)
    for i in range(size):
        key = mix(key + words.key[at + i])
    return at, key


def within(text: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Fingerprints that differ between texts, to find repeats inside each text."""
    return mix(key + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
