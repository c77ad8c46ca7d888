"""Executor-side near-duplicate detection: compute MinHash sketches, then screen and verify bounded tiles of candidates.

Screening uses BayesLSH-Lite (Satuluri and Parthasarathy, 2012).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import xxhash

from tarncast.llm import words
from tarncast.llm.tasks import iter_blocks

HASH_BYTES = 2

_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH with a configurable similarity threshold and false negative rate.

    Two texts are near duplicates if the Jaccard similarity of their word shingle sets is at least `percent`. Banding
    misses such a pair with probability at most `miss_probability`. Screening prunes a pair only if its posterior
    probability of being a near duplicate is lower than that.
    """

    percent: int = 80
    shingle_words: int = 5
    miss_probability: float = 1e-6
    band_hashes: int = 5
    batch_hashes: int = 32

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "percent must be from 1 to 100, and miss_probability between 0 and 1"
            )

    @cached_property
    def n_bands(self) -> int:
        """The minimum number of LSH bands needed to satisfy `miss_probability`."""
        p_band_miss = 1 - (self.percent / 100) ** self.band_hashes
        return (
            math.ceil(math.log(self.miss_probability) / math.log(p_band_miss))
            if p_band_miss
            else 1
        )

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum cumulative number of matching hashes a pair needs after each batch to avoid being pruned.

        Under a uniform prior, m matches among n hashes give P(similarity >= t) = P(Binomial(n + 1, t) <= m).
        """
        n_batches = math.ceil(self.n_bands * self.band_hashes / self.batch_hashes)
        t = self.percent / 100
        hash_counts = range(
            self.batch_hashes, (n_batches + 1) * self.batch_hashes, self.batch_hashes
        )
        posteriors = [
            accumulate([_binomial_pmf(m, n + 1, t) for m in range(n)])
            for n in hash_counts
        ]
        return [
            sum(p < self.miss_probability / n_batches for p in posterior)
            for posterior in posteriors
        ]

    def shingle_sets(
        self, documents: Iterator[tuple]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the id and distinct shingles, as sorted 64-bit hashes, for each (id, text)."""
        for ids, texts in iter_blocks(documents):
            tokens = words.split(
                [text.lower() for text in texts], words.SPLIT_ON_WHITESPACE
            )
            hashes = tokens.hashes()
            shingles = words.hash_ngrams(hashes, self.shingle_words)
            for doc_id, (start, end) in zip(ids, pairwise(tokens.bounds.tolist())):
                if end - start >= self.shingle_words:
                    yield doc_id, words.distinct(
                        shingles[start : end - self.shingle_words + 1]
                    )
                else:
                    yield doc_id, words.hash_ngrams(
                        hashes[start:end], max(end - start, 1)
                    )

    def signed_sets(
        self, documents: Iterator[tuple]
    ) -> Iterator[tuple[int, bytes, bytes]]:
        """Yield the id, MinHash signature bytes and shingle set bytes for each (id, text)."""
        n_hashes = len(self.least_matches) * self.batch_hashes
        permutations = words.random_constants(n_hashes, seed=1).astype(np.uint32)[
            :, None
        ] | np.uint32(1)
        for doc_id, shingles in self.shingle_sets(documents):
            keys = shingles.astype(np.uint32)
            minima = np.full(n_hashes, 2**32 - 1, np.uint32)
            for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
                np.minimum(
                    minima,
                    (permutations * keys[start : start + _SHINGLE_BATCH_SIZE]).min(
                        axis=1
                    ),
                    out=minima,
                )
            yield doc_id, minima.astype(np.uint16).tobytes(), shingles.tobytes()

    def sketches(self, documents: Iterator[tuple]) -> Iterator[tuple]:
        """Yield the id and the shingle set's size, 128-bit digest and signature for each (id, text)."""
        for doc_id, signature, shingles in self.signed_sets(documents):
            yield doc_id, len(shingles) // 8, xxhash.xxh3_128_digest(
                shingles
            ), signature

    def screen(
        self, candidates: np.ndarray, signatures: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of the pairs in a candidate matrix that pass every batch of hashes."""
        left, right = np.nonzero(np.triu(candidates, 1))
        hashes = np.frombuffer(b"".join(signatures), np.uint16).reshape(
            len(signatures), -1, self.batch_hashes
        )
        matches = np.zeros(len(left), np.int32)
        for batch, min_matches in zip(
            np.ascontiguousarray(hashes.swapaxes(0, 1)), self.least_matches
        ):
            matches += (batch.take(left, axis=0) == batch.take(right, axis=0)).sum(
                axis=1, dtype=np.int32
            )
            keep_mask = matches >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            matches = matches[keep_mask]
        return left, right

    def verify(
        self,
        ids: Sequence[int],
        sets: Sequence[bytes],
        left: np.ndarray,
        right: np.ndarray,
    ) -> list[tuple]:
        """Check screened pairs by exact Jaccard similarity and return edges to the smallest id in each component.

        Pairs that are already connected are skipped, so a tile of near-identical documents takes linear time.
        """
        if not left.size:
            return []
        sizes = np.array([len(shingles) // 8 for shingles in sets])
        vocabulary, codes = np.unique(
            np.frombuffer(b"".join(sets), np.uint64), return_inverse=True
        )
        encoded_sets = np.split(codes, np.cumsum(sizes)[:-1])
        run_starts = np.flatnonzero(words.run_start_mask(left))
        roots = np.array(ids)
        shingle_mask = np.zeros(len(vocabulary), bool)
        for node, candidates in zip(left[run_starts], np.split(right, run_starts[1:])):
            unlinked = candidates[roots[candidates] != roots[node]]
            if not unlinked.size:
                continue
            shingle_mask[encoded_sets[node]] = True
            hits = shingle_mask[
                np.concatenate([encoded_sets[other] for other in unlinked.tolist()])
            ]
            shingle_mask[encoded_sets[node]] = False
            overlap = np.add.reduceat(
                hits, np.cumsum(sizes[unlinked]) - sizes[unlinked], dtype=np.int64
            )
            matched = unlinked[
                100 * overlap
                >= self.percent * (sizes[node] + sizes[unlinked] - overlap)
            ]
            if matched.size:
                roots_to_merge = np.append(roots[matched], roots[node])
                roots[(roots[:, None] == roots_to_merge).any(axis=1)] = (
                    roots_to_merge.min()
                )
        return [
            (doc_id, root)
            for doc_id, root in zip(ids, roots.tolist())
            if doc_id != root
        ]


def _binomial_pmf(k: int, n: int, p: float) -> float:
    """Return P(Binomial(n, p) = k), for k < n."""
    if p == 1:
        return 0.0
    log_coefficient = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    return math.exp(log_coefficient + k * math.log(p) + (n - k) * math.log1p(-p))
