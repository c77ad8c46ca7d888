"""Tokenise blocks of texts using a Hugging Face `tokenizers` JSON file."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The byte-level BPE pre-tokenizer regex, and the bytes that map to themselves in its vocabulary.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_LONG_WORD_BYTES = 256
_TEXTS_PER_CALL = 64


def read_tokenizer_json(path: str | None = None) -> str:
    """Read the tokenizer JSON at `path`, or the default tokenizer in $TOKENIZER_DIR if no path is given."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


class Encoder:
    """Encodes texts to the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, never truncated or padded.

    A plain byte-level BPE never merges across the whitespace before a word, so each distinct word in a block is
    encoded once. Typical words take a fast path through `tiktoken` with the same vocabulary, which produces the same
    ids several times faster. Tokenizers are loaded lazily, so an encoder can be broadcast.
    """

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        self._definition = tokenizer_json
        self._added = [token["content"] for token in config["added_tokens"]]
        self._ranks = (
            _merge_ranks(tokenizer_json, config["model"])
            if _is_plain_byte_level(config)
            else None
        )
        excluded_lead_bytes = _UNICODE_WHITESPACE_LEAD_BYTES + bytes(
            token.encode()[0] for token in self._added
        )
        self._opens_word = np.array(
            [byte > 0x20 and byte not in excluded_lead_bytes for byte in range(256)]
        )

    def encode(self, texts: Sequence[bytes]) -> Iterator[np.ndarray]:
        """Yield the token ids of each UTF-8 text."""
        if not self._ranks:
            yield from self._whole([text.decode() for text in texts])
            return
        data = np.frombuffer(b"".join(texts), np.uint8)
        offsets = np.cumsum([0, *map(len, texts)], dtype=np.int32)
        is_boundary = self._word_starts(data, offsets)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        dict_array = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        ).dictionary_encode()
        (ids, spans), word_indices = (
            self._words(dict_array.dictionary),
            dict_array.indices.to_numpy(),
        )
        for start_word, end_word in pairwise(
            np.searchsorted(boundaries, offsets).tolist()
        ):
            starts, counts = spans.take(word_indices[start_word:end_word], axis=0).T
            gather_offsets = np.repeat(starts - np.cumsum(counts) + counts, counts)
            yield ids.take(gather_offsets + np.arange(len(gather_offsets)))

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the spaces and line feeds followed, in the same text, by a known non-whitespace byte."""
        is_start = np.zeros(len(data) + 1, bool)
        is_start[:-2] = ((data[:-1] == 0x20) | (data[:-1] == 0x0A)) & self._opens_word[
            data[1:]
        ]
        is_start[offsets - 1] = False
        return is_start

    def _words(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Encode words, returning their concatenated token ids and each word's (start, count) span in that array."""
        offsets = np.frombuffer(words.buffers()[1], np.int32, len(words) + 1)
        data = np.frombuffer(words.buffers()[2], np.uint8, offsets[-1])
        lengths = np.diff(offsets)
        use_fast_path = self._word_starts(data, offsets)[offsets[:-1]] & (
            lengths <= _LONG_WORD_BYTES
        )
        for token in self._added:
            use_fast_path &= ~pc.match_substring(words, token).to_numpy(
                zero_copy_only=False
            )
        encoding, token_lengths = self._by_rank
        fast_ids = encoding.encode_to_numpy(
            data[np.repeat(use_fast_path, lengths)].tobytes().decode()
        )
        fallback_ids = list(self._whole(words.filter(~use_fast_path).to_pylist()))

        ends = np.searchsorted(
            np.cumsum(token_lengths[fast_ids]),
            np.cumsum(lengths[use_fast_path]),
            "right",
        )
        counts = np.concatenate(
            [
                np.diff(ends, prepend=0),
                np.array([len(ids) for ids in fallback_ids], int),
            ]
        )
        spans = np.empty((len(words), 2), np.int32)
        spans[np.argsort(~use_fast_path, kind="stable")] = np.column_stack(
            [np.cumsum(counts) - counts, counts]
        )
        return np.concatenate([fast_ids, *fallback_ids], dtype="<u4"), spans

    def _whole(self, texts: Sequence[str]) -> Iterator[np.ndarray]:
        for batch in batched(texts, _TEXTS_PER_CALL):
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield np.array(encoding.ids, "<u4")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _by_rank(self) -> tuple[tiktoken.Encoding, np.ndarray]:
        token_lengths = np.zeros(max(self._ranks.values()) + 1, np.int32)
        token_lengths[list(self._ranks.values())] = [
            len(token) for token in self._ranks
        ]
        encoding = tiktoken.Encoding(
            "own",
            pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )
        return encoding, token_lengths


def _merge_ranks(tokenizer_json: str, model: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids if merging by lowest id is equivalent to applying the merge list, else return None.

    The two are equivalent if ids increase in merge order and every token's text encodes to that token alone: two
    adjacent tokens that concatenate to another token can then only be the pair it was merged from.
    """
    non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    byte_decoder = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
        enumerate(non_printable, 256)
    )
    merged = [
        "".join(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in model["merges"]
    ]
    tokens = [*map(chr, byte_decoder), *merged]
    vocab = model["vocab"]
    bpe = Tokenizer.from_str(tokenizer_json).model
    if all(vocab[a] < vocab[b] for a, b in pairwise(merged)) and all(
        len(bpe.tokenize(token)) == 1 for token in tokens
    ):
        return {
            token.translate(byte_decoder).encode("latin-1"): vocab[token]
            for token in tokens
        }
    return None


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and all(_is_plain_token(token) for token in config["added_tokens"])
    )


def _is_plain_token(token: dict) -> bool:
    is_one_word = token["content"].isascii() and token["content"].split() == [
        token["content"]
    ]
    return is_one_word and not (
        token["lstrip"] or token["rstrip"] or token["single_word"]
    )
