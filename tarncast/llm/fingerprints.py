"""I-Match fingerprints with randomised lexicons (Chowdhury et al., 2002; Kołcz, Chowdhury and Alspector, 2004).

The lexicon contains the corpus terms within an inverse document frequency (IDF) range, which excludes stop words and
typos. The first signature of a text hashes its sorted distinct lexicon terms, making it invariant to reordering and
to edits outside the lexicon. Later signatures use progressively smaller random subsets of the lexicon and tolerate
more edits, so the number of matching signatures measures the similarity of two texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarncast.llm import words
from tarncast.llm.columns import utf8
from tarncast.llm.tasks import iter_blocks, map_rows, iter_rows
from tarncast.operators.skew import BROADCAST_BYTES, SkewAwareLookup
from tarncast.sources.workspace import materialise_as_parquet

EMPTY_SIGNATURE = "-"
MIN_LEXICON_FRACTION = 1 / 4096

# Terms are 48-bit hashes, leaving the high bits for the text index so a whole block can be ordered in one sort.
_TERM_BITS = 48
_BLOCKS_PER_COUNT = 32


class IMatch:
    """Fingerprint texts using a lexicon of the corpus terms with `min_idf <= ln(N / doc_freq) <= max_idf`.

    Every row of `corpus` counts towards the IDF, including duplicates and rows with null `text`. The lexicon fraction
    sampled per signature decays geometrically from 1 to `smallest_share` over the `n_signatures` that every text
    gets. Extra signatures continue at the same rate for as long as the text has terms in their subsets. The lexicon
    is broadcast if it fits in `broadcast_bytes` and joined otherwise; both strategies give the same fingerprints.
    """

    def __init__(
        self,
        corpus: DataFrame,
        min_idf: float = 2.0,
        max_idf: float = 10.0,
        n_signatures: int = 64,
        smallest_share: float = MIN_LEXICON_FRACTION,
        broadcast_bytes: int = BROADCAST_BYTES,
    ) -> None:
        counts_df = corpus.select(utf8("text").alias("text")).mapInArrow(
            _count_terms, "term long, n_docs long"
        )
        idf = F.log(F.lit(corpus.count()) / F.sum("n_docs"))
        lexicon_df = (
            counts_df.groupBy("term")
            .agg(idf.alias("idf"))
            .where(F.col("idf").between(min_idf, max_idf))
        )
        self.lexicon = materialise_as_parquet(lexicon_df.select("term"), "lexicon")
        self._shares = np.geomspace(1, smallest_share, n_signatures)
        # The extra fractions decay to a single term of the hash space, so they cover texts of any length.
        decay = smallest_share ** (1 / max(n_signatures - 1, 1))
        self._further = decay ** np.arange(
            n_signatures, -_TERM_BITS / np.log2(decay) if decay < 1 else 0
        )
        self._broadcast = None
        if 8 * self.lexicon.count() <= broadcast_bytes:
            self._broadcast = corpus.sparkSession.sparkContext.broadcast(
                np.sort(self.lexicon.toArrow()["term"])
            )

    def fingerprint(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
    ) -> DataFrame:
        """Add the fingerprint of `text_col` as `output_col`, replacing any existing column of that name.

        A fingerprint is a colon-separated list of hex signatures, with a dash for each signature that has no terms.
        Signatures beyond `n_signatures` are appended with semicolons, up to the last non-empty one. Case and
        punctuation are ignored, and null is treated as empty text. A text with no lexicon terms falls back to all of
        its terms so that unrelated short texts do not collide.
        """
        if self._broadcast is None:
            return self._fingerprint_by_join(docs, text_col, output_col)
        broadcast_lexicon = self._broadcast
        fractions = self._shares
        extra_fractions = self._further

        @F.arrow_udf("string")
        def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            lexicon_index = pd.Index(broadcast_lexicon.value)
            for texts in batches:
                fingerprints = []
                for (block,) in iter_blocks(zip(texts.to_pylist())):
                    text_ids, terms = _extract_distinct_terms(block)
                    in_lexicon = lexicon_index.get_indexer(terms) >= 0
                    mask = (
                        in_lexicon
                        | (
                            np.bincount(text_ids[in_lexicon], minlength=len(block)) == 0
                        )[text_ids]
                    )
                    fingerprints += _compute_signatures(
                        text_ids[mask],
                        terms[mask],
                        len(block),
                        fractions,
                        extra_fractions,
                    )
                yield pa.array(fingerprints, pa.string())

        return docs.withColumn(output_col, compute_fingerprints(utf8(text_col)))

    def _fingerprint_by_join(
        self, docs: DataFrame, text_col: str, output_col: str
    ) -> DataFrame:
        fractions = self._shares
        extra_fractions = self._further

        def extract_terms(rows: Iterator[tuple]) -> Iterator[tuple]:
            for keys, block in iter_blocks(rows):
                text_ids, terms = _extract_distinct_terms(block)
                yield from zip(
                    keys,
                    np.split(
                        terms, np.searchsorted(text_ids, np.arange(1, len(block)))
                    ),
                )

        def compute_fingerprints(rows: Iterator[tuple]) -> Iterator[tuple]:
            for keys, term_lists in iter_blocks(rows):
                text_ids = np.repeat(
                    np.arange(len(keys)), [len(terms) for terms in term_lists]
                )
                yield from zip(
                    keys,
                    _compute_signatures(
                        text_ids,
                        np.concatenate(term_lists),
                        len(keys),
                        fractions,
                        extra_fractions,
                    ),
                )

        join_key = F.unhex(F.sha2(utf8(text_col), 256)).alias("key")
        terms_df = map_rows(
            docs.select(join_key, utf8(text_col).alias("text")),
            extract_terms,
            "key binary, terms array<long>",
        )
        lexicon_lookup = SkewAwareLookup(
            self.lexicon.withColumn("listed", F.col("term")), "term", broadcast_bytes=0
        )
        terms_df = lexicon_lookup.attach(
            terms_df.select("key", F.explode("terms").alias("term")), "left"
        )
        selected_terms = F.when(
            F.count("listed") > 0, F.collect_set("listed")
        ).otherwise(F.collect_set("term"))
        fingerprints_df = map_rows(
            terms_df.groupBy("key").agg(F.sort_array(selected_terms).alias("terms")),
            compute_fingerprints,
            "key binary, print string",
        )
        joined_df = docs.select(join_key, F.struct("*").alias("row")).join(
            fingerprints_df, "key", "left"
        )
        fingerprint = F.coalesce(
            "print", F.lit(":".join([EMPTY_SIGNATURE] * len(fractions)))
        )
        return joined_df.select(
            F.col("row").withField(output_col, fingerprint).alias("row")
        ).select("row.*")


def estimate_jaccard(
    left: str | Column,
    right: str | Column,
    smallest_share: float = MIN_LEXICON_FRACTION,
) -> Column:
    """Estimate the Jaccard similarity J of two texts' lexicon terms from their fingerprints.

    If each lexicon fraction is q times the previous one, about ln(1 - J) / ln(q) non-empty signatures match,
    regardless of text length. The result is 1 only for identical fingerprints, including those of two empty texts.
    """
    left_sigs, right_sigs = (
        F.split(F.replace(column, F.lit(";"), F.lit(":")), ":")
        for column in (left, right)
    )
    matches = F.filter(
        F.zip_with(
            left_sigs, right_sigs, lambda a, b: (a == b) & (a != EMPTY_SIGNATURE)
        ),
        lambda x: x,
    )
    estimate = 1 - F.pow(
        smallest_share,
        F.size(matches) / F.greatest(F.size(F.split(left, ":")) - 1, F.lit(1)),
    )
    return F.when(left_sigs == right_sigs, 1.0).otherwise(estimate)


def _extract_distinct_terms(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, term hash) pairs as parallel arrays, sorted by text and then by term."""
    tokens = words.terms(texts)
    keys = words.distinct(
        tokens.owners() << _TERM_BITS
        | tokens.hashes().view(np.int64) & (2**_TERM_BITS - 1)
    )
    return keys >> _TERM_BITS, keys & (2**_TERM_BITS - 1)


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate document frequencies map-side, so a common term is shuffled once for thousands of documents."""
    block_terms = (
        _extract_distinct_terms(texts)[1]
        for (texts,) in iter_blocks(iter_rows(batches))
    )
    while chunk := list(islice(block_terms, _BLOCKS_PER_COUNT)):
        terms, counts = np.unique(np.concatenate(chunk), return_counts=True)
        yield pa.record_batch({"term": terms, "n_docs": counts})


def _compute_signatures(
    text_ids: np.ndarray,
    terms: np.ndarray,
    n_texts: int,
    fractions: np.ndarray,
    extra_fractions: np.ndarray,
) -> list[str]:
    multipliers = words.random_constants(
        len(fractions) + len(extra_fractions), seed=3
    ) | np.uint64(1)
    subsets = (
        np.flatnonzero(
            terms.view(np.uint64) * multiplier <= np.uint64(int(fraction * 2**64) - 1)
        )
        for fraction, multiplier in zip([*fractions, *extra_fractions], multipliers)
    )
    columns, boundary_ids = [], np.arange(n_texts + 1)
    for subset in islice(subsets, len(fractions)):
        data, offsets = (
            terms[subset].tobytes(),
            (8 * np.searchsorted(text_ids[subset], boundary_ids)).tolist(),
        )
        columns.append(
            [
                xxhash.xxh3_64_hexdigest(data[a:b]) if a < b else EMPTY_SIGNATURE
                for a, b in pairwise(offsets)
            ]
        )

    # The extra subsets are sparse, so iterate only over the texts that have a term in each.
    extra_signatures = [[] for _ in range(n_texts)]
    for position, subset in enumerate(subsets):
        for text_id in set(text_ids[subset].tolist()):
            signature = xxhash.xxh3_64_hexdigest(
                terms[subset[text_ids[subset] == text_id]].tobytes()
            )
            extra_signatures[text_id] += [EMPTY_SIGNATURE] * (
                position - len(extra_signatures[text_id])
            ) + [signature]
    return [
        ";".join([":".join(signatures), *extras])
        for signatures, extras in zip(zip(*columns), extra_signatures)
    ]
