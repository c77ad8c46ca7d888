"""Tests for licence scanning: name matching against a naive search, and notice matching on hand-written cases."""

from __future__ import annotations

import math
import random
import re

import pytest

from tarncast.llm.licence_templates import NAME_TEMPLATES, NOTICE_TEMPLATES, Template
from tarncast.llm.licences import scan_licences
from tarncast.llm.queries import licence_labels
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, random_text


def naive_licence_search(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    names = [
        (template.label, template.text.encode().lower().split())
        for template in NAME_TEMPLATES
    ]
    matches = [
        (i, label)
        for label, phrase in names
        for i in range(len(words))
        if words[i : i + len(phrase)] == phrase
    ]
    starts = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_finds_all_licence_name_occurrences(spark, sample_dir, tmp_path, capsys):
    rng = random.Random(0)
    parts = "GNU General Public|gnu|License|license|Apache|MIT|MİT|cc|BY|é|2".split("|")
    fuzz_texts = [
        "".join(rng.choice(parts) + rng.choice("  \n-_\u00a0") for _ in range(n))
        for n in range(120)
    ]
    all_templates = " ".join(
        template.text for template in NOTICE_TEMPLATES + NAME_TEMPLATES
    )
    sample = [
        row.text
        for row in spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    ]
    rows = [
        *enumerate(
            [
                *fuzz_texts,
                *EDGE_CASE_TEXTS,
                all_templates,
                "mit license " * 5000,
                *sample,
            ]
        ),
        *[(None, "cc by")] * 2,
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result = licence_labels(spark, str(tmp_path))
    actual = result.collect()
    assert sorted((row[:6] for row in actual), key=str) == sorted(
        (naive_licence_search(*row) for row in rows), key=str
    )
    assert all(
        {*row.base_labels.split(",")} <= {"", *row.labels.split(",")}
        and 0 <= row.score <= 1
        for row in actual
    )
    result.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_notice_matching_tolerates_edits_but_requires_key_phrases(spark):
    mit = next(notice.text for notice in NOTICE_TEMPLATES if notice.label == "mit")
    cases = {
        f"{random_text(1, 50)}\n# {mit.upper()}": {"mit"},
        mit.replace("any person", "any person, firm or other body").replace(
            "associated", ""
        ): {"mit"},
        mit.replace("without restriction", "under strict conditions"): set(),
        "Permission is hereby granted to park here without restriction": set(),
        " ".join(sorted(mit.split())): set(),
        "This work is licensed under the GNU General Public License, version 3.": {
            "gpl",
            "gpl-3.0",
        },
        "Licensed under CC BY-NC 4.0. All rights reserved.": {
            "cc-by",
            "cc-by-nc",
            "all-rights-reserved",
        },
        "CC0 1.0 Universal": {"cc0"},
        "// SPDX-License-Identifier: MIT": {"mit"},
        "Licence: GPL-2.0-only, parts LGPL-2.1-or-later": {"gpl-2.0", "lgpl-2.1"},
        "The GPL is not only 2.0 pages long": set(),
    }
    rows = sorted(scan_licences(make_documents_df(spark, list(cases))).collect())
    assert [{match.label for match in row.matches} for row in rows] == list(
        cases.values()
    )
    assert rows[0].matches == [(50, "mit", False, 1.0)]
    assert all(0.8 < match.score < 1 for match in rows[1].matches)


def test_notice_matches_and_scores_agree_with_brute_force(spark):
    notice = Template("trial", "alpha beta gamma delta epsilon zeta", ("gamma delta",))
    terms, rng = notice.text.split(), random.Random(1)
    docs = [
        [
            rng.choice([word, word, word, rng.choice(terms), "other"])
            for word in terms * 2
        ]
        for _ in range(200)
    ]
    idf = [
        math.log(1 + (len(docs) + 1) / sum(word in words for words in docs))
        for word in terms
    ]

    def find_expected_matches(words: list[str]):
        for start in range(-len(terms), len(words)):
            windows = [
                words[max(i - 1, 0) : max(i + 2, 0)]
                for i in range(start, start + len(terms))
            ]
            score = sum(
                weight
                for weight, word, window in zip(idf, terms, windows)
                if word in window
            ) / sum(idf)
            n_aligned = sum(
                0 <= i < len(words) and words[i] == word
                for i, word in enumerate(terms, start)
            )
            span_text = " ".join(words[max(start - 1, 0) : start + len(terms) + 1])
            if n_aligned >= 2 and "gamma delta" in span_text and score >= 0.6:
                yield max(start, 0), "trial", False, pytest.approx(score, abs=1e-6)

    rows = sorted(
        scan_licences(
            make_documents_df(spark, [" ".join(words) for words in docs]),
            [notice],
            slack=1,
        ).collect()
    )
    assert [row.matches for row in rows] == [
        list(find_expected_matches(words)) for words in docs
    ]


def test_probe_selection_breaks_frequency_ties_alphabetically(spark):
    # Key phrase words are always probes. The other words yield a second start offset only if they are probes too.
    for suffix, n_starts in (("a b", 2), ("y z", 1)):
        notice = Template("trial", f"m n {suffix}", ("m n",))
        text = f"m n inserted {suffix}"
        assert (
            len(
                scan_licences(make_documents_df(spark, [text]), [notice], n_probes=2)
                .first()
                .matches
            )
            == n_starts
        )


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licences(
            make_documents_df(spark, ["text"]),
            [Template("odd", "some wording", ("other words",))],
        )
