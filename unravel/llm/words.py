"""Words and word shingles of whole Arrow text columns, as 64-bit hashes.

Words are maximal runs of word bytes.  Both word rules used here are decided
by ASCII characters alone, so UTF-8 bytes can be classified without decoding:
every byte of a non-ASCII character is a word byte.  A word's hash is a
polynomial over its bytes, read off one running sum per stretch of text, so
a column is hashed with a few vector operations and no per-word Python.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

U64 = np.uint64
#: Bytes hashed in one go, as a power of two; longer stretches only where a single word is longer.
#: Each byte takes a task some 50 bytes of memory meanwhile.
STRETCH_BITS = 17
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_JOIN = U64(0xD6E8FEB86659FD93)
#: Bits of a set's outline.
OUTLINE_BITS = 1024

_ascii_upper = np.arange(256, dtype=np.uint8)
_ascii_upper[65:91] += 32
#: Byte by which each byte is read: A-Z as a-z.
FOLD = _ascii_upper
#: Words are what ASCII white space (space, tab to carriage return) separates.
BETWEEN_SPACES = ~np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Words are runs of ASCII letters and digits and all non-ASCII characters.
ALPHANUMERIC = np.array([chr(b).isalnum() or b > 0x7F for b in range(256)])


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (splitmix64's finisher)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_BYTE_VALUE = mixed(np.arange(1, 257, dtype=U64))[FOLD]


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, U64), np.full(n, _BASE_INVERSE, U64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and where each text begins in them (one more entry than texts)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]] if len(texts) else np.zeros(0, np.uint8)
    return data, offsets - offsets[0] if len(texts) else np.zeros(1, np.int64)


def word_hashes(texts: pa.Array | pa.ChunkedArray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin among them."""
    data, offsets = text_bytes(texts)
    inside = word_bytes[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | first[:-1]))
    ends = np.flatnonzero(inside & (~np.append(inside[1:], False) | first[1:])) + 1 if len(data) else starts
    out = np.empty(len(starts), U64)
    done = 0
    while done < len(starts):
        at = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, at + (1 << STRETCH_BITS), "right")))
        stretch = data[at : ends[upto - 1]]
        up, down = _powers(1 << max(STRETCH_BITS, int(len(stretch) - 1).bit_length()))
        sums = np.concatenate([np.zeros(1, U64), np.cumsum(_BYTE_VALUE[stretch] * up[: len(stretch)])])
        s, e = starts[done:upto] - at, ends[done:upto] - at
        out[done:upto] = (sums[e] - sums[s]) * down[s]
        done = upto
    return mixed(out), np.searchsorted(starts, offsets)


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on, over the whole array."""
    n = max(0, len(words) - length + 1)
    out = np.full(n, length, U64)
    for i in range(length):
        out = out * _JOIN + words[i : i + n]
    return mixed(out)


def shingle_sets(texts: pa.Array | pa.ChunkedArray, length: int = 5) -> list[np.ndarray]:
    """Each text's set of word shingles as sorted distinct hashes.

    A text with fewer words than ``length`` has its whole word sequence as one
    shingle; a text without words (or null) has the empty set.
    """
    words, at = word_hashes(texts, BETWEEN_SPACES)
    every = runs(words, length)
    out = []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a >= length:
            own = np.sort(every[a : b - length + 1])
            out.append(own[np.append(True, own[1:] != own[:-1])])
        else:
            out.append(runs(words[a:b], b - a) if b > a else np.zeros(0, U64))
    return out


def outline(own: np.ndarray) -> np.ndarray:
    """A set of hashes as OUTLINE_BITS bits, packed into signed 64-bit numbers; each element sets one bit."""
    bits = np.zeros(OUTLINE_BITS, bool)
    bits[(own & U64(OUTLINE_BITS - 1)).astype(np.int64)] = True
    return np.packbits(bits).view(np.int64)
