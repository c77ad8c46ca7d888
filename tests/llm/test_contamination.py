"""Test benchmark leak detection against naive greedy string tiling of every document-item pair."""

from __future__ import annotations

import re
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tarncast.llm import contamination, words
from tarncast.llm.contamination import (
    build_contamination_report,
    drop_contaminated,
    find_leaks,
    find_greedy_tiles,
)
from tarncast.llm.queries import benchmark_contamination
from tarncast.llm.tables import SCHEMAS, read_table
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, edited, random_text
from tests.tables import make_df


def naive_tiles(item: list, doc: list, min_match: int) -> list[tuple[int, int, int]]:
    item = [*item, "end of item"]
    doc = [*doc, "end of document"]
    tiles = []
    while True:
        item_pos, doc_pos, size = 0, 0, 0
        for i, j in product(range(len(item)), range(len(doc))):
            n = 0
            while item[i + n] == doc[j + n]:
                n += 1
            if n > size:
                item_pos, doc_pos, size = i, j, n
        if size < min_match:
            return tiles
        item[item_pos : item_pos + size], doc[doc_pos : doc_pos + size] = [
            "item tile"
        ] * size, ["document tile"] * size
        tiles.append((item_pos, doc_pos, size))


def naive_leaks(texts: list, items: list) -> list[tuple]:
    leaks = []
    for (doc_id, text), (item_id, item) in product(enumerate(texts), enumerate(items)):
        item_words, doc_words = (
            re.findall(r"\w+", (raw_text or "").lower()) for raw_text in (item, text)
        )
        tiles = naive_tiles(item_words, doc_words, 4)
        if (
            tiles
            and (coverage := sum(tile[2] for tile in tiles) / len(item_words)) >= 0.5
        ):
            leaks.append((doc_id, item_id, coverage, sorted(tiles)))
    return leaks


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(st.integers(1, 3), max_size=25),
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 4),
)
def test_tiles_match_naive_greedy_tiling(item, doc, min_match):
    hashed = (words.mix64(np.array(tokens, np.uint64)) for tokens in (item, doc))
    assert find_greedy_tiles(*hashed, min_match) == naive_tiles(item, doc, min_match)


def test_leaks_match_naive_all_pairs_tiling(spark):
    prefix = "which of the following is true"
    items = [f"{prefix} {random_text(n, 6 + n)}" for n in range(20)] + [
        prefix,
        prefix,
        random_text("plain", 40),
        "too short",
        None,
    ]
    item_words = items[22].split()
    chunks = [" ".join(item_words[start : start + 10]) for start in (30, 10, 0, 20)]
    texts = [
        f"{random_text(100, 30)} {items[22].upper().replace(' ', ',\n')} {random_text(101, 30)}",
        f" {random_text(102, 5)} ".join(chunks),
        " ".join(item_words[:20]),
        " ".join(item_words[:19]),
        " ".join(chunks[:1] * 4),
        edited(items[22], 3, 0),
        f"{prefix} {random_text(103, 9)} {' '.join(items[10].split()[-5:])}",
        random_text(104, 200),
        *EDGE_CASE_TEXTS[:-1],
    ]
    expected = naive_leaks(texts, items)
    assert [pair[:2] for pair in expected] == [
        (0, 22),
        (1, 22),
        (2, 22),
        (5, 22),
        (6, 0),
        (6, 10),
        (6, 20),
        (6, 21),
    ]
    benchmark = make_df(spark, enumerate(items), SCHEMAS["benchmark"])
    # Items 20 and 21 both contain only the shared prefix, so item 21 represents both.
    expected = [
        (*leak, 2 if leak[1] == 21 else 1) for leak in expected if leak[1] != 20
    ]
    assert (
        sorted(find_leaks(make_documents_df(spark, texts), benchmark).collect())
        == expected
    )


def test_shared_instruction_is_tiled_once_per_template_but_counted_per_item(
    spark, monkeypatch
):
    pair_counts = []
    original_tiled = contamination._tiled

    def tiled_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_tiled(pairs, *args)

    monkeypatch.setattr(contamination, "_tiled", tiled_spy)
    instruction = "read the passage and then choose the one answer that fits"
    items = [f"{instruction} {random_text(n, 10 + n % 3)}" for n in range(150)]
    texts = [
        f"{random_text(-n, 3)} {instruction} {random_text(n + 999, 3)}"
        for n in range(1, 60)
    ]
    # These documents have extra overlap with the items that would otherwise represent their templates.
    texts += [
        items[147],
        f"{items[148][-30:]} {items[145][-40:]} {instruction}",
        items[149],
        instruction[5:],
    ]
    docs = make_documents_df(spark, texts)
    benchmark = make_df(spark, enumerate(items), SCHEMAS["benchmark"])
    leaks = find_leaks(docs, benchmark)
    expected = naive_leaks(texts, items)
    assert pair_counts[0] < 3 * len(texts)
    assert all(tuple(leak[:4]) in expected for leak in leaks.collect())
    for row in build_contamination_report(docs, leaks).collect():
        matches = [
            (coverage, item_id, tiles)
            for doc_id, item_id, coverage, tiles in expected
            if doc_id == row.doc_id
        ]
        assert row[2:] == (len(matches), *max(matches, default=(0, None, None)))


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [row.text for row in read_table(spark, sample_dir, "benchmark").collect()]
    docs = read_table(spark, sample_dir, "documents").collect()
    expected = {doc.doc_id: any(item in doc.text for item in items) for doc in docs}
    assert any(expected.values())
    assert (
        dict(
            benchmark_contamination(spark, sample_dir)
            .select("doc_id", "contaminated")
            .collect()
        )
        == expected
    )


def test_handles_null_ids_duplicate_rows_and_leak_at_end_of_long_text(spark):
    item = "again " * 8 + random_text(1, 12)
    benchmark = make_df(
        spark, [(None, item), (None, item), (3, item)], SCHEMAS["benchmark"]
    )
    docs = make_documents_df(
        spark,
        [
            (None, item),
            (1, item),
            (1, item),
            (1, "clean"),
            (2, EDGE_CASE_TEXTS[-1] + item),
            (3, None),
        ],
    )
    report = build_contamination_report(docs, find_leaks(docs, benchmark)).select(
        "doc_id", "n_items", "coverage", "item_id"
    )
    assert sorted(report.collect(), key=str) == [
        (1, 2, 1, 3),
        (2, 2, 1, 3),
        (3, 0, 0, None),
        (None, 2, 1, 3),
    ]
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert sorted(row[:2] for row in clean_docs.collect()) == [(1, "clean"), (3, None)]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 6


def test_duplicate_copies_of_full_benchmark_report_each_item_once(spark):
    items = [f"which of the following is true {random_text(n, 14)}" for n in range(500)]
    benchmark = make_df(spark, enumerate(items), SCHEMAS["benchmark"])
    leaks = find_leaks(make_documents_df(spark, [(7, "\n".join(items))] * 3), benchmark)
    assert sorted(leaks.collect()) == [
        (7, n, 1, [(0, 20 * n, 20)], 1) for n in range(500)
    ]
