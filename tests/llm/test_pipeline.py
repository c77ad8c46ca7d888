"""Integration tests for the pipeline stages on synthetic data, and for all built-in corpus queries on empty tables."""

from __future__ import annotations

import inspect
import os
import subprocess
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tarncast.llm import queries
from tarncast.llm.tables import SCHEMAS, read_table
from tarncast.llm.tokens import read_tokenizer_json
from tarncast.sources.workspace import materialise_as_parquet
from tests.llm.texts import (
    CONFLICTING_COLS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    edited,
    random_text,
)
from tests.tables import make_df

PUBLIC = [value for name, value in vars(queries).items() if not name.startswith("_")]
QUERIES = [
    f for f in PUBLIC if inspect.isfunction(f) and f.__module__ == queries.__name__
]


def write_tables(spark, data_dir, **tables) -> str:
    for name, schema in SCHEMAS.items():
        make_df(spark, tables.get(name, []), schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("corpus"))


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_queries_return_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_each_stage_removes_only_its_target_records(spark, tmp_path):
    clean_texts = {n: random_text(n, 200) for n in range(20)}
    benchmark_text = random_text("item", 30)
    dirty_texts = {
        20: None,
        21: "12 34 56",
        22: clean_texts[0],
        23: edited(clean_texts[1], 2, 0),
        24: f"{random_text('host', 100)} {' '.join(clean_texts[2].split()[50:130])}",
        25: f"{random_text('leak', 100)} {benchmark_text}",
    }
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    data_dir = write_tables(
        spark, tmp_path, documents=rows + rows[3:4], benchmark=[(0, benchmark_text)]
    )
    docs = read_table(spark, data_dir, "documents")
    for (name, stage), remaining_ids in zip(
        corpus_pipeline.STAGES, [[3, 22, 23, 24, 25], [24, 25], [24, 25], [24]]
    ):
        docs = materialise_as_parquet(stage(spark, docs, data_dir), name)
        assert docs.schema == read_table(spark, data_dir, "documents").schema
        assert sorted(row.doc_id for row in docs.collect()) == sorted(
            [*clean_texts, *remaining_ids]
        )
    texts = {
        row.doc_id: row.text for row in docs.filter("n_chars = length(text)").collect()
    }
    assert texts.items() > clean_texts.items() and len(texts[24].split()) < 130

    pieces = corpus_pipeline.pack(spark, docs, data_dir).collect()
    tokenizer = Tokenizer.from_str(read_tokenizer_json())
    assert {
        row.doc_id: tokenizer.decode(np.frombuffer(row.ids, "<u4")[:-1].tolist())
        for row in pieces
    } == texts


def test_each_stage_handles_edge_case_rows_as_documented(spark, tmp_path):
    benchmark_text = random_text("item", 30)
    text = random_text("text", 80)
    long_text = random_text("long", 200_000)
    blank_rows = [(1, None), (2, ""), (3, EDGE_CASE_TEXTS[2])]
    rows = [
        *blank_rows,
        (None, text),
        (4, text),
        (4, text),
        (5, text),
        (6, long_text),
        (7, " ".join(benchmark_text.split()[:15])),
    ]
    columns = {
        "lang": F.lit("en"),
        "source": F.lit(None).cast("string"),
        "n_chars": F.lit(None).cast("long"),
    }
    docs = make_documents_df(spark, rows).withColumns(columns)
    data_dir = write_tables(spark, tmp_path, benchmark=[(0, benchmark_text)])
    for (_, stage), dropped in zip(
        corpus_pipeline.STAGES,
        [blank_rows, [(4, text), (5, text)], [(5, text)], rows[-1:]],
    ):
        actual = stage(spark, docs, data_dir).collect()
        assert Counter(row[:2] for row in actual) == Counter(rows) - Counter(dropped)
        assert all(
            list(row.asDict()) == docs.columns and list(row[2:-3]) == CONFLICTING_COLS
            for row in actual
        )

    tokenizer = Tokenizer.from_str(read_tokenizer_json())
    pieces = corpus_pipeline.pack(spark, docs, data_dir).collect()
    token_counts = Counter(
        (row.doc_id, token)
        for row in pieces
        for token in np.frombuffer(row.ids, "<u4").tolist()
    )
    assert token_counts == Counter(
        (doc_id, token)
        for doc_id, text in rows
        for token in [*tokenizer.encode(text or "").ids, 1]
    )


def test_pipeline_runs_without_package_on_worker_pythonpath(sample_dir, tmp_path):
    script = (
        f"import sys; sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r}); import corpus_pipeline; "
        "from tarncast.session import build_session; "
        "spark = build_session('local[4]', {'spark.sql.shuffle.partitions': '4'}); "
        f"assert corpus_pipeline.run(spark, {sample_dir!r}).count() > 0"
    )
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, env=env, check=True, timeout=900
    )
