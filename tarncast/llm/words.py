"""Vectorized tokenization and hashing for batches of texts, without allocating a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import xxhash

# Byte classes for the split tables. Chinese and Japanese use no spaces, so each character can be treated as a word.
_SEPARATOR, _LETTER, _IDEOGRAPH = 0, 1, 2
_WHITESPACE = b" \t\n\v\f\r"
_NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_IDEOGRAPH_LEAD_BYTES = bytes(range(0xE3, 0xEA))

# Matches UTF-8 encoded Latin-1 symbols, general punctuation and CJK punctuation.
_UNICODE_PUNCTUATION_PATTERN = re.compile(
    rb"\xc2[\x80-\xbf]|\xe2[\x80\x81][\x80-\xbf]|\xe3\x80[\x80-\xbf]"
)

_TEXT_PADDING = b" " * 8
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 32

KARP_RABIN_BASE = 0x9E3779B97F4A7C15


def _build_split_table(separators: bytes, ideographs: bytes = b"") -> bytes:
    return bytes(
        _SEPARATOR if b in separators else _IDEOGRAPH if b in ideographs else _LETTER
        for b in range(256)
    )


SPLIT_ON_WHITESPACE = _build_split_table(_WHITESPACE)
SPLIT_ON_WHITESPACE_AND_IDEOGRAPHS = _build_split_table(
    _WHITESPACE, _IDEOGRAPH_LEAD_BYTES
)
_SPLIT_ON_PUNCTUATION = _build_split_table(_NOT_ALPHANUMERIC, _IDEOGRAPH_LEAD_BYTES)


class Words(NamedTuple):
    """A tokenized batch of texts. `data` holds the texts at the offsets in `origins`, with eight spaces around each.

    Word i is `data[starts[i]:ends[i]]`, and text t spans word indices `bounds[t]` to `bounds[t + 1]` (exclusive).
    """

    data: bytes
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all the bytes of each word."""
        uint64_windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = lengths.view(np.uint64) * np.uint64(KARP_RABIN_BASE)
        hashes = mix64(
            hashes
            ^ (uint64_windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        )
        pending_indices = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending_indices] - offset
            chunks = (
                uint64_windows[self.starts[pending_indices] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending_indices] = mix64(hashes[pending_indices] ^ chunks)
            pending_indices = pending_indices[remaining_bytes > 8]
        for i in pending_indices:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes


def split(texts: Sequence[bytes], split_table: bytes) -> Words:
    """Tokenize UTF-8 texts using the byte classes in `split_table`."""
    data = _TEXT_PADDING.join([b"", *texts, b""])
    byte_classes = data.translate(split_table)
    in_word = np.frombuffer(byte_classes, np.uint8) != _SEPARATOR
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    if _IDEOGRAPH in byte_classes:
        ideograph_starts = np.flatnonzero(
            np.frombuffer(byte_classes, np.uint8) == _IDEOGRAPH
        )
        split_points = distinct(
            np.concatenate([ideograph_starts, ideograph_starts + 3])
        )
        split_points = split_points[in_word[split_points - 1] & in_word[split_points]]
        boundaries = np.sort(np.concatenate([boundaries, split_points, split_points]))
    text_offsets = np.cumsum(
        [len(_TEXT_PADDING), *(len(text) + len(_TEXT_PADDING) for text in texts)]
    )
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return Words(
        data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
    )


def terms(texts: Sequence[bytes]) -> Words:
    """Tokenize texts into lowercase words, dropping punctuation."""
    return split([_normalize_text(text) for text in texts], _SPLIT_ON_PUNCTUATION)


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of every n-gram of `ngram_size` words."""
    ngram_hashes = np.zeros(max(len(hashes) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        ngram_hashes *= np.uint64(KARP_RABIN_BASE)
        ngram_hashes += hashes[offset : offset + len(ngram_hashes)]
    return ngram_hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def random_constants(count: int, seed: int) -> np.ndarray:
    """Generate pseudorandom 64-bit values that are reproducible across machines and NumPy versions."""
    return mix64(
        (np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32))
        * np.uint64(KARP_RABIN_BASE)
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, sorting is several times faster than `np.unique`."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def _normalize_text(text: bytes) -> bytes:
    if text.isascii():
        return text.lower()
    return _UNICODE_PUNCTUATION_PATTERN.sub(
        b" ", text.decode(errors="replace").lower().encode()
    )
