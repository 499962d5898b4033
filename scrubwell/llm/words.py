"""Vectorized word tokenization that produces byte offsets and hashes instead of strings."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from scrubwell.llm.arrays import flatten_bytes, hash_spans, mix64

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    A word is a run of characters other than space and U+0009 to U+000D. A null text has no words.
    ``starts`` and ``ends`` hold each word's byte offsets in ``data``. Text ``i`` spans words
    ``bounds[i]:bounds[i + 1]`` and bytes ``byte_bounds[i]:byte_bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.byte_bounds = flatten_bytes(texts)
        is_whitespace = np.ones(len(self.data) + 2, bool)
        is_whitespace[1:-1] = (self.data == 0x20) | (
            (self.data >= 0x09) & (self.data <= 0x0D)
        )
        is_text_boundary = np.zeros(len(self.data) + 1, bool)
        is_text_boundary[self.byte_bounds] = True
        self.starts = np.flatnonzero(
            ~is_whitespace[1:] & (is_whitespace[:-1] | is_text_boundary)
        )
        self.ends = np.flatnonzero(
            ~is_whitespace[:-1] & (is_whitespace[1:] | is_text_boundary)
        )
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every ``size``-word window that fits within a single text."""
        return np.flatnonzero(
            np.arange(len(self)) + size <= self.bounds[1:][self.text_of]
        )

    def hash_windows(
        self, start_indices: np.ndarray, size: int | np.ndarray
    ) -> np.ndarray:
        """Compute the rolling hash of the ``size``-word window at each of ``start_indices``."""
        prefix_sums, inverse_powers = self._rolling
        return mix64(
            (prefix_sums[start_indices + size] - prefix_sums[start_indices])
            * inverse_powers[start_indices]
        )

    @cached_property
    def _rolling(self) -> tuple[np.ndarray, np.ndarray]:
        powers = np.cumprod(np.full(len(self), _HASH_BASE, np.uint64))
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self.hashes * powers, out=prefix_sums[1:])
        return prefix_sums, np.cumprod(
            np.full(len(self), _INVERSE_HASH_BASE, np.uint64)
        )
