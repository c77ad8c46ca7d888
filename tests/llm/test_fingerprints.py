"""Test I-Match fingerprints against term sets computed in Python."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tarncast.llm import words
from tarncast.llm.fingerprints import IMatch, estimate_jaccard
from tarncast.llm.tables import read_table
from tests.comparing import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, edited, random_text
from tests.tables import make_df


def test_first_signatures_match_iff_lexicon_terms_match(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    imatch = IMatch(docs, min_idf=2, max_idf=6)
    rows = imatch.fingerprint(docs).collect()
    term_sets = [frozenset(re.findall(r"[^\W_]+", row.text.lower())) for row in rows]
    doc_freqs = Counter(term for terms in term_sets for term in terms)
    lexicon = {
        term
        for term, count in doc_freqs.items()
        if 2 <= math.log(len(rows) / count) <= 6
    }
    filtered = [terms & lexicon or terms for terms in term_sets]
    signatures = [row.fingerprint.split(":")[0] for row in rows]
    assert imatch.lexicon.count() == len(lexicon)
    assert (
        len(set(filtered))
        == len(set(signatures))
        == len(set(zip(filtered, signatures)))
        < len(set(term_sets))
    )


def test_each_signature_hashes_sorted_random_term_subset(spark):
    texts = [random_text(n, 10 * n) for n in range(1, 20)]
    docs = make_documents_df(spark, texts)
    rows = (
        IMatch(docs, min_idf=0, n_signatures=7, smallest_share=1 / 64)
        .fingerprint(docs)
        .collect()
    )
    multipliers = [
        constant | 1 for constant in words.random_constants(7, seed=3).tolist()
    ]
    sizes = np.zeros(7)
    for row in rows:
        terms = sorted(
            {
                int(words.terms([word.encode()]).hashes()[0]) % 2**48
                for word in row.text.split()
            }
        )
        subsets = [
            [term for term in terms if term * mult % 2**64 < 2**64 >> k]
            for k, mult in enumerate(multipliers)
        ]
        packed = (
            b"".join(term.to_bytes(8, "little") for term in subset)
            for subset in subsets
        )
        signatures = [
            xxhash.xxh3_64_hexdigest(data) if data else "-" for data in packed
        ]
        assert row.fingerprint.partition(";")[0].split(":") == signatures
        sizes += [len(subset) for subset in subsets]
    np.testing.assert_allclose(sizes / sizes[0], 0.5 ** np.arange(7), atol=0.03)


def test_similarity_decreases_with_edits_and_ignores_order_case_and_stop_words(spark):
    texts = [f"the {random_text(n, 150)}" for n in range(60)]
    variants = [(0, text, ", ".join(text.upper().split()[:0:-1])) for text in texts]
    variants += [
        (n_edits, text, edited(text, n_edits, n))
        for n_edits in (3, 50, 151)
        for n, text in enumerate(texts)
    ]
    imatch = IMatch(make_documents_df(spark, texts))
    pairs = make_df(spark, variants, "n_edits int, text string, other string")
    fingerprints = imatch.fingerprint(imatch.fingerprint(pairs), "other", "other")
    means = dict(
        fingerprints.groupBy("n_edits")
        .agg(F.avg(estimate_jaccard("fingerprint", "other")))
        .collect()
    )
    assert 1 == means[0] > means[3] > means[50] > means[151] == 0
    # Replacement words are not in the lexicon, so each edit only removes a term.
    assert [means[3], means[50]] == pytest.approx([147 / 150, 100 / 150], abs=0.05)


def test_estimates_jaccard_similarity_for_short_and_long_texts(spark):
    def make_pair(n_terms: int, jaccard: float, seed: int) -> tuple:
        terms = [
            f"t{n_terms}x{round(100 * jaccard)}x{seed}x{n}" for n in range(n_terms)
        ]
        n_exclusive = round(n_terms * (1 - jaccard) / 2)
        return (
            n_terms,
            jaccard,
            " ".join(terms[n_exclusive:]),
            " ".join(terms[:-n_exclusive]),
        )

    rows = [
        make_pair(n_terms, jaccard, seed)
        for n_terms in (40, 400)
        for jaccard in (0.2, 0.5, 0.9)
        for seed in range(80)
    ]
    pairs = make_df(
        spark, rows, "n_terms int, jaccard double, text string, other string"
    )
    imatch = IMatch(pairs.select("text").union(pairs.select("other")))
    fingerprints = imatch.fingerprint(imatch.fingerprint(pairs), "other", "other")
    for _, jaccard, mean in (
        fingerprints.groupBy("n_terms", "jaccard")
        .agg(F.avg(estimate_jaccard("fingerprint", "other")))
        .collect()
    ):
        assert mean == pytest.approx(jaccard, abs=0.07)


@pytest.mark.parametrize(
    ("n_terms", "jaccard"), [(20_000, 0.5), (50_000, 0.9), (600_000, 0.9)]
)
def test_jaccard_estimate_stays_accurate_for_very_long_texts(spark, n_terms, jaccard):
    n_exclusive = round(n_terms * (1 - jaccard) / 2)
    term_lists = (
        [f"t{seed}x{n}" for n in range(n_terms)] for seed in range(1_200_000 // n_terms)
    )
    rows = [
        (" ".join(terms[n_exclusive:]), " ".join(terms[:-n_exclusive]))
        for terms in term_lists
    ]
    imatch = IMatch(make_documents_df(spark, []))
    pairs = make_df(spark, rows, "text string, other string")
    fingerprints = imatch.fingerprint(imatch.fingerprint(pairs), "other", "other")
    assert fingerprints.agg(F.avg(estimate_jaccard("fingerprint", "other"))).first()[
        0
    ] == pytest.approx(jaccard, abs=0.07)


def test_joined_and_broadcast_lexicons_give_same_extra_signatures_for_long_text(spark):
    docs = make_documents_df(
        spark, [random_text("long", 30_000), *(random_text(n, 20) for n in range(10))]
    )
    broadcast, joined = (
        IMatch(docs, broadcast_bytes=limit).fingerprint(docs) for limit in (2**20, 0)
    )
    assert_same_rows(joined, broadcast)
    assert ";" in broadcast.filter("doc_id = 0").first().fingerprint


def test_joined_and_broadcast_lexicons_give_same_fingerprints_for_edge_cases(spark):
    docs = make_documents_df(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *(random_text(n % 7, n) for n in range(40)),
            (None, "one"),
            (3, "one"),
        ],
    )
    broadcast, joined = (
        IMatch(docs, max_idf=3.5, broadcast_bytes=limit).fingerprint(docs)
        for limit in (2**20, 0)
    )
    assert_same_rows(joined, broadcast)
    fingerprints = dict(broadcast.select("text", "fingerprint").collect())
    assert fingerprints[None] == fingerprints[""] == ":".join("-" * 64)
    assert (
        len({fingerprints[text] for text in EDGE_CASE_TEXTS})
        == len(EDGE_CASE_TEXTS) - 2
    )
    assert broadcast.select(
        estimate_jaccard("fingerprint", "fingerprint")
    ).distinct().collect() == [(1,)]


def test_empty_corpus_has_empty_lexicon(spark):
    imatch = IMatch(make_documents_df(spark, []))
    assert imatch.fingerprint(make_documents_df(spark, [])).collect() == []
    assert (
        len(
            {
                row.fingerprint
                for row in imatch.fingerprint(
                    make_documents_df(spark, ["a b", "B, a", "c"])
                ).collect()
            }
        )
        == 2
    )
