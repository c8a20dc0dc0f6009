"""Vectorized word tokenization and hashing for a batch of texts within a task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPACE = ord(" ")


class TokenizedTexts:
    """The words of a batch of UTF-8 texts, flattened into one sequence. Any byte <= 0x20 (space) is a delimiter.

    Word ``n`` is ``data[starts[n]:ends[n]]`` and belongs to text ``owners[n]``. Text ``t`` starts at byte offset
    ``text_starts[t]`` and contains the words from index ``firsts[t]`` to ``firsts[t + 1]`` (exclusive).
    """

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.data = b" ".join([b"", *texts, bytes(8)])
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        is_word_byte = np.frombuffer(self.data, np.uint8) > _SPACE
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.firsts = np.searchsorted(self.starts, self.text_starts)
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.firsts))

    def between(self, start_index: int, end_index: int) -> list[bytes]:
        """Return the words from ``start_index`` to ``end_index`` (exclusive)."""
        return [
            self.data[start:stop]
            for start, stop in zip(
                self.starts[start_index:end_index], self.ends[start_index:end_index]
            )
        ]

    def hashes(self) -> np.ndarray:
        """Hash each word from its length and its first and last eight bytes, ignoring ASCII case."""
        byte_windows = np.ndarray(
            len(self.data) - 7, "<u8", self.data.lower(), strides=(1,)
        )
        lengths = self.ends - self.starts
        mask = _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        prefix = byte_windows[self.starts] & mask
        suffix = byte_windows[np.maximum(self.starts, self.ends - 8)] & mask
        return _mix_hash(_mix_hash(prefix) + suffix + lengths.astype(np.uint64))


def ngram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a hash for each n-gram of ``ngram_size`` words, indexed by the position of its first word."""
    num_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    hashes = word_hashes[:num_ngrams]
    for offset in range(1, ngram_size):
        hashes = hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + num_ngrams]
    return hashes


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(29))
