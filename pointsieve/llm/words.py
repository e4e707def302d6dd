"""Words of Arrow text columns as NumPy arrays, with 64-bit hashes of words and word sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)

#: The bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\v\f\r"


def byte_set(members: bytes) -> np.ndarray:
    """A table over all byte values that is true for the members."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


IN_WORD = ~byte_set(SPACES)
#: Letters and digits of ASCII and every byte of other characters; punctuation separates.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: Other characters that are no letter, mark or digit, such as typographic quotes, long dashes and no-break spaces.
OTHER_SIGNS = r"[^\x00-\x7F\pL\pM\p{Nd}]+"


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest slice seen."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n + 1:
            size = max(n + 1, SLICE_BYTES + 1)
            cls.up, cls.down = (np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, b)]), dtype=np.uint64)
                                for b in (_BASE, _INVERSE))
        return cls.up[: n + 1], cls.down[: n + 1]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def sequence_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each pair, equal for equal content wherever it stands."""
    up, down = _Powers.to(len(values))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values * up[: len(values)], dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def slices(column: pa.Array | pa.ChunkedArray, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, rows) in runs of about `most` bytes; a longer text is a run of its own. Nulls become empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    sizes = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(column):
        before = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, before + most, "right")))
        yield at, column.slice(at, end - at)
        at = end


class Words:
    """The words of a run of texts.

    `starts` and `ends` are byte positions in `data`; the words of text i are
    those from `first[i]` up to `first[i + 1]`.
    """

    def __init__(self, texts: pa.Array, inside: np.ndarray = IN_WORD):
        _, offsets, data = texts.buffers()
        at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        self.data = np.frombuffer(data or b"", np.uint8)[at[0] : at[-1]]
        at = at - at[0]
        n = len(self.data)
        edge = np.zeros(n + 1, bool)
        edge[at] = True
        word = np.zeros(n + 2, bool)
        word[1:-1] = inside[self.data]
        self.starts = np.flatnonzero(word[1:-1] & (edge[:-1] | ~word[:-2]))
        self.ends = np.flatnonzero(word[1:-1] & (edge[1:] | ~word[2:])) + 1
        self.first = np.searchsorted(self.starts, at)

    def hashes(self) -> np.ndarray:
        """One hash per word."""
        return sequence_hashes(_BYTE_VALUES[self.data], self.starts, self.ends)

    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)

    def grams(self, hashes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(word number, hash) of every run of k words inside one text."""
        last = np.repeat(self.first[1:], self.counts())
        at = np.flatnonzero(np.arange(len(hashes)) + k <= last)
        return at, sequence_hashes(hashes, at, at + k)

    def text_of(self, words: np.ndarray) -> np.ndarray:
        """The text number of each word number."""
        return np.searchsorted(self.first, words, "right") - 1

    def spelled(self, start: int, end: int) -> list[bytes]:
        """The words numbered start up to end, as bytes."""
        raw = self.data.tobytes() if end - start > 1000 else None
        if raw is not None:
            return [raw[a:b] for a, b in zip(self.starts[start:end].tolist(), self.ends[start:end].tolist())]
        return [self.data[a:b].tobytes() for a, b in zip(self.starts[start:end], self.ends[start:end])]


def alphanumeric_words(texts: pa.Array) -> Words:
    """The runs of letters, marks and digits of any script; `data` has a space for other signs beyond ASCII."""
    return Words(pc.replace_substring_regex(texts, OTHER_SIGNS, " "), ALPHANUMERIC)
