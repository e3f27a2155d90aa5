"""Words of text columns as 64-bit hashes, many texts at a time.

The functions take plain lists of UTF-8 bytes (``None`` counts as empty) and return flat numpy
arrays with an offsets array, as Arrow does: text ``i`` owns ``values[starts[i]:starts[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Upper limit of text bytes that are turned into word arrays at once.
BLOCK_BYTES = 2 << 20

# Every ASCII byte that is neither a letter nor a digit becomes a space; A-Z become a-z.
ALPHANUMERIC = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256)
)

_MULTIPLIERS = np.random.default_rng(20_011).integers(1, 2**63, 64, dtype=np.uint64) * 2 + 1


def blocks(
    batches: Iterable[pa.RecordBatch], text: str, limit: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Cut record batches into slices of about ``limit`` text bytes (one row at least)."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text)).cast(pa.binary())
        ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(start, stop - start), column.slice(start, stop - start).to_pylist()
            start = stop


def hash_words(texts: list[bytes | None], table: bytes | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word: runs between ASCII white space, A-Z lower-cased.

    ``table`` (a 256-byte translation table) replaces the lower-casing, for other word rules.
    """
    words: list[bytes] = []
    starts = np.zeros(len(texts) + 1, np.int64)
    for i, text in enumerate(texts):
        if text:
            words += (text.translate(table) if table else text.lower()).split()
        starts[i + 1] = len(words)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), starts


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them serves as a hash."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words that begin at each position (shorter by ``size - 1``)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = words[:n] * _MULTIPLIERS[0]
    for j in range(1, size):
        total += words[j : n + j] * _MULTIPLIERS[j]
    return mix(total + np.uint64(size))


def shingle_sets(
    words: np.ndarray, starts: np.ndarray, size: int
) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``size``-word shingles.

    A text of fewer words has one shingle, its whole word sequence; one without words has none.
    """
    grams = gram_hashes(words, size)
    out = []
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        if b - a >= size:
            s = np.sort(grams[a : b - size + 1])
            out.append(s[np.concatenate(([True], s[1:] != s[:-1]))])
        else:
            out.append(gram_hashes(words[a:b], b - a) if b > a else np.zeros(0, np.uint64))
    return out
