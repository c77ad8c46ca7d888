"""Test passage deduplication guarantees and compare results with a byte-by-byte reference implementation."""

from __future__ import annotations

import re
from bisect import bisect_left

import pyarrow.compute as pc

from tarncast.llm import repeats
from tarncast.llm.queries import repeated_passages
from tarncast.llm.repeats import MIN_WORDS, SPACING, compute_gear_hashes, remove_repeats
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, random_text


def naive_rolling_hashes(data: bytes) -> list[int]:
    hashes = [0]
    for byte in data:
        hashes.append(((hashes[-1] << 2) + int(repeats._GEAR_TABLE[byte])) % 2**16)
    return hashes[1:]


def naive_chunk_spans(data: bytes) -> list[tuple[int, int]]:
    words = [word.span() for word in re.finditer(rb"\S+", data)]
    hashes = naive_rolling_hashes(b" " * 8 + data)
    windows = (
        range(start, start + SPACING) for start in range(len(words) - SPACING + 1)
    )
    boundaries = sorted(
        {
            0,
            len(words),
            *(min(window, key=lambda i: hashes[words[i][0] + 7]) for window in windows),
        }
    )
    starts = [boundary for boundary in boundaries if boundary + MIN_WORDS <= len(words)]
    spans = [
        (start, boundaries[bisect_left(boundaries, start + MIN_WORDS)])
        for start in starts
    ]
    return [
        (words[a][0], words[b - 1][1])
        for a, b in spans + [(start, len(words)) for start in starts[-1:]]
    ]


def naive_remove_repeats(texts: list[str]) -> list[str]:
    seen, results = set(), []
    for data in map(str.encode, texts):
        spans = naive_chunk_spans(data)
        first_end = {data[a:b]: b for a, b in sorted(spans, reverse=True)}
        removed = {
            i
            for a, b in spans
            if data[a:b] in seen or a >= first_end[data[a:b]]
            for i in range(a, b)
        }
        seen.update(data[a:b] for a, b in spans)
        results.append(
            bytes(byte for i, byte in enumerate(data) if i not in removed).decode()
        )
    return results


def run_remove_repeats(spark, texts: list) -> list:
    return sorted(
        remove_repeats(make_documents_df(spark, texts)).collect(),
        key=lambda row: (row.doc_id is None, row.doc_id),
    )


def test_gear_hashes_match_naive_rolling_hashes():
    data = random_text(0, 50).encode()
    assert compute_gear_hashes(data).tolist() == naive_rolling_hashes(data)


def test_sample_deduplication_matches_sequential_reference(spark, sample_dir):
    texts = [
        row.text
        for row in spark.read.parquet(f"{sample_dir}/documents.parquet")
        .orderBy("doc_id")
        .collect()
    ]
    rows = sorted(repeated_passages(spark, sample_dir).collect())
    assert [row.text for row in rows] == naive_remove_repeats(texts) != texts
    assert [row.has_repeats for row in rows] == [
        row.text != text for row, text in zip(rows, texts)
    ]
    assert all(
        row.removed_bytes == len(text.encode()) - len(row.text.encode())
        for row, text in zip(rows, texts)
    )


def test_detects_fifty_word_duplicates_at_any_offset_and_ignores_short_phrases(spark):
    def make_texts_with_passage(length: int, copy: int) -> list[str]:
        offsets = range(150)
        return [
            f"{random_text(f'a{length, copy, n}', n + copy)} {random_text(f'{length, n}', length)} end{copy}"
            for n in offsets
        ]

    texts = [
        *make_texts_with_passage(50, 0),
        *make_texts_with_passage(26, 0),
        *make_texts_with_passage(26, 1),
        *make_texts_with_passage(50, 1),
    ]
    rows = run_remove_repeats(spark, texts)
    assert [row.text for row in rows[:450]] == texts[:450]
    for n, (row, text) in enumerate(zip(rows[450:], texts[450:])):
        assert len(text.split()) - len(row.text.split()) >= MIN_WORDS
        assert all(
            text.encode()[a:b].decode() in random_text(f"{50, n}", 50)
            for a, b in row.removed_spans
        )


def test_keeps_only_first_occurrence_of_fifty_word_passage_within_document(spark):
    def repeat_passage(passage: str, n: int) -> str:
        return " ".join(
            f"{random_text(f'{passage, copy}', n + copy)} {passage} end{copy}"
            for copy in range(3)
        )

    passages = [
        random_text(f"{length, n}", length) for length in (26, 50) for n in range(40)
    ]
    texts = [repeat_passage(passage, n) for n, passage in enumerate(passages)]
    rows = run_remove_repeats(spark, texts)
    assert [row.text for row in rows[:40]] == texts[:40]
    for row, text, passage in zip(rows[40:], texts[40:], passages[40:]):
        assert row.text.count(passage) == 1 and row.text.startswith(
            text[: text.index("end0")]
        )
        assert [
            text.encode()[a:b].decode() in passage for a, b in row.removed_spans
        ] == [True, True]


def test_deduplicates_passage_across_rows_with_same_id_and_ignores_self_overlap(spark):
    passage = random_text("shared", 60)
    repetitive_text = "echo " * (2 * MIN_WORDS - 1)
    rows = run_remove_repeats(
        spark,
        [
            *((0, f"{random_text(n, 20)} {passage}") for n in range(6)),
            (1, repetitive_text),
        ],
    )
    assert sum(passage in row.text for row in rows) == 1
    assert rows[-1].text == repetitive_text


def test_handles_edge_case_texts_and_ids(spark):
    text = random_text(1, 80)
    ideographs = "".join(chr(0x4E00 + 37 * n) for n in range(80))
    edge_cases = [
        *EDGE_CASE_TEXTS,
        ideographs,
        f"{random_text(2, 80)} {random_text(2, 80)}",
    ]
    id_cases = [
        (100, text),
        (100, text),
        (101, text),
        (101, random_text(3, 80)),
        (None, text),
    ]
    rows = run_remove_repeats(spark, [*edge_cases, *edge_cases, *id_cases])
    first_copies = [
        *edge_cases[:-3],
        "again " * MIN_WORDS + " ",
        ideographs,
        *naive_remove_repeats(edge_cases[-1:]),
    ]
    assert [row.text for row in rows[: 2 * len(edge_cases)]] == [
        *first_copies,
        *edge_cases[:-3],
        " ",
        "",
        "",
    ]
    expected = [
        (100, text),
        (100, text),
        (101, ""),
        (101, random_text(3, 80)),
        (None, text),
    ]
    assert (
        sorted(((row.doc_id, row.text) for row in rows[2 * len(edge_cases) :]), key=str)
        == expected
    )
    assert {(row["row"], row["data"], row["spans"]) for row in rows} == {
        ("row", "data", "spans")
    }


def test_frequent_passage_does_not_cause_skew(spark):
    texts = [
        f"{random_text(n, 30)} {random_text('shared', 80) * (n % 3 == 0)}"
        for n in range(900)
    ]
    chunks = repeats._build_chunk_table(
        range(900), [0] * 900, [text.encode() for text in texts], MIN_WORDS, SPACING
    )
    (flagged,) = repeats._flag_batch_duplicates(iter([chunks]))
    candidate_digests = flagged.filter(pc.invert(flagged["known_repeat"]))[
        "digest_high"
    ]
    assert len(candidate_digests.unique()) == len(candidate_digests)
    assert [
        row.doc_id for row in run_remove_repeats(spark, texts) if row.removed_bytes
    ] == list(range(3, 900, 3))


def test_removes_thousands_of_passages_from_long_document(spark):
    texts = [
        " ".join(
            f"{random_text(n, 55)} {random_text(f'{copy, n}', 30)}" for n in range(3000)
        )
        for copy in range(2)
    ]
    rows = run_remove_repeats(spark, texts)
    assert [len(row.removed_spans) for row in rows] == [0, 3000]
    assert [row.text for row in rows] == naive_remove_repeats(texts)
