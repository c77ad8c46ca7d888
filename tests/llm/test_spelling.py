"""Test spelling variant grouping and k-d tree range searches against brute-force references."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from tarncast.llm.letter_tree import LetterTree
from tarncast.llm.spelling import (
    extract_words,
    group_variants,
    find_candidate_substitutions,
)
from tarncast.llm.tables import read_table
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df
from tests.tables import make_df


def naive_spelling_corrections(
    occurrences: Counter, min_length: int = 6, min_count: int = 5
) -> list[tuple]:
    counts = {
        word: n
        for word, n in occurrences.items()
        if len(word) >= min_length and n >= min_count
    }
    letters = ["", *set("".join(counts))]
    corrections = {}
    n_neighbours = {}
    for word, n in counts.items():
        edit_spans = [
            (i, i + n_deleted) for i in range(len(word) + 1) for n_deleted in (0, 1)
        ]
        edits = {
            word[:start] + letter + word[end:]
            for start, end in edit_spans
            for letter in letters
        }
        neighbours = [
            candidate
            for candidate in edits
            if candidate in counts and candidate != word
        ]
        best = min(
            neighbours,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        corrections[word], n_neighbours[word] = (
            best if best and counts[best] >= 5 * n else None
        ), len(neighbours)

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if corrections[word] else word

    rows = (
        (
            word,
            target,
            find_root(word),
            counts[word],
            n_neighbours[word],
            counts.get(target),
        )
        for word, target in corrections.items()
    )
    return sorted(rows)


def make_occurrences_df(spark, counts: Counter):
    return make_df(spark, zip(counts.elements()), "word string").repartition(3)


def random_letter_multisets(
    seed: int, length: int, letters: str = "aabbcdeé水"
) -> list[str]:
    rng = random.Random(seed)
    return sorted({"".join(sorted(rng.choices(letters, k=length))) for _ in range(400)})


def test_sample_variant_groups_match_brute_force(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    texts = (row.text.encode().lower().decode() for row in docs.collect())
    expected = naive_spelling_corrections(
        Counter(word for text in texts for word in re.findall("[a-zÀ-ÿ]+", text))
    )
    assert (
        sorted(group_variants(extract_words(docs), cell_bags=100).collect()) == expected
    )


@pytest.mark.parametrize("cell_bags", [3, 20_000])
def test_finds_all_pairs_in_dense_vocabulary_with_many_anagrams(spark, cell_bags):
    rng = random.Random(0)
    words = [
        "".join(rng.choices("aab\x00é水\U0001f30a", k=rng.randint(1, 7)))
        for _ in range(3000)
    ]
    words += [
        "".join(perm)
        for letters in ("vwxyz", "vwxyu", "vwxy")
        for perm in permutations(letters)
    ]
    counts = Counter({word: rng.choice([1, 1, 2, 5, 5, 26]) for word in words})
    result = group_variants(
        make_occurrences_df(spark, counts + Counter([None, ""])),
        0,
        1,
        cell_bags=cell_bags,
    )
    assert sorted(result.collect()) == naive_spelling_corrections(counts, 1, 1)


def test_handles_correction_chains_ties_thresholds_and_long_words(spark):
    chain = {
        "colour": 625,
        "colours": 125,
        "colourss": 25,
        "kolourss": 5,
        "kolours": 4,
        "color": 9999,
    }
    # The wave emoji (U+1F30A) sorts after the fullwidth tilde (U+FF5E) by code point, but before it in UTF-16.
    tied = {
        "wavesx": 5,
        "waves\U0001f30a": 25,
        "waves～": 25,
        "silent": 5,
        "listen": 99,
        "silend": 24,
    }
    long_words = {"ab" * 50_000: 25, "ab" * 30_000 + "b" + "ab" * 19_999: 5}
    rows = {
        row.word: row[1:]
        for row in group_variants(
            make_occurrences_df(spark, Counter(chain | tied | long_words))
        ).collect()
    }
    assert rows["kolourss"] == ("colourss", "colour", 5, 1, 25)
    assert rows["colour"] == (None, "colour", 625, 1, None)
    assert rows["wavesx"] == ("waves～", "waves～", 5, 2, 25)
    assert rows["silent"] == (None, "silent", 5, 1, None)
    assert [rows[word][2:] for word in long_words] == [(25, 1, None), (5, 1, 25)]
    assert rows.keys() == (chain | tied | long_words).keys() - {"kolours", "color"}


def test_extracts_latin_letter_runs_and_lowercases_only_ascii(spark):
    texts = [
        (None, "ÉCLAIRS, short 3rd-Quarter's \N{KELVIN SIGN}elvins"),
        *[(1, "Straße")] * 2,
        *EDGE_CASE_TEXTS,
    ]
    words = Counter(
        row.word for row in extract_words(make_documents_df(spark, texts)).collect()
    )
    assert words == Counter(
        ["Éclairs", "quarter", "elvins", "straße", "straße", "x" * 70_000]
    )
    assert group_variants(extract_words(make_documents_df(spark, []))).collect() == []


def test_finds_candidate_substitutions_per_letter_multiset(spark):
    rows = find_candidate_substitutions(
        make_df(spark, zip(["abc", "abd", "ab", "xyz"]), "bag string")
    ).collect()
    substitutions = [
        (bag, *divmod(code, 2**21))
        for bag, encoded in rows
        for code in np.frombuffer(encoded, np.int64).tolist()
    ]
    assert sorted(substitutions) == [
        ("abc", ord("c"), 0),
        ("abc", ord("c"), ord("d") + 1),
        ("abd", ord("d"), 0),
    ]


@pytest.mark.parametrize(("length", "radius"), [(6, 2), (7, 1)])
def test_range_search_matches_brute_force(length, radius):
    tree = LetterTree(multisets := random_letter_multisets(0, 6))
    points = tree.counts(random_letter_multisets(1, length))
    query_indices, match_indices = np.nonzero(
        np.abs(points[:, None] - tree.counts(multisets)).sum(axis=2) <= radius
    )
    assert len(set(tree.leaves)) == len(multisets)
    assert sorted(zip(*tree.search(points, 1, radius - 1))) == sorted(
        zip(query_indices, tree.leaves[match_indices])
    )


def test_unbounded_tree_assigns_each_multiset_one_cell_and_prunes_most_others():
    tree = LetterTree(random_letter_multisets(0, 9), leaf_size=4, unbounded=True)
    points = tree.counts(random_letter_multisets(1, 9, "abcdeé水xyz") + ["a" * 9])
    assert sorted(tree.search(points, 0, 0)[0]) == list(range(len(points)))
    assert len(tree.search(points, 1, 1)[0]) < 0.2 * len(points) * len(set(tree.leaves))
