"""Tests that incrementally updated tables tolerate out-of-order, replayed and partially written batches."""

from __future__ import annotations

import random
import shutil
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from tarncast.jobs import readings
from tarncast.operators.keys import KeyBloomFilter
from tarncast.operators.weather import history_features
from tarncast.sources.keyed_table import KeyedTable
from tarncast.sources.schemas import OBSERVATION_UPDATES
from tests.stored import fingerprint, count_shuffled_rows
from tests.tables import make_df

TABLE_SCHEMA = "day date, depth double, value int, gone boolean"


def make_keyed_table(spark, path, **options) -> KeyedTable:
    template_df = make_df(spark, [], TABLE_SCHEMA).drop("gone")
    return KeyedTable.shaped_like(
        template_df, str(path), ["day", "depth"], time="day", **options
    )


def test_upserts_and_deletes_match_reference_dict_across_snapshots(spark, tmp_path):
    rng, table, expected = (
        random.Random(0),
        make_keyed_table(spark, tmp_path, snapshot_every=2),
        {},
    )
    keys = [(date(2025, 1, day), depth) for day in (1, 2, 3) for depth in (None, 1.5)]
    for batch in range(6):
        changes = [
            (*key, rng.choice([batch, None]), rng.random() < 0.3)
            for key in rng.sample(keys, 4)
        ]
        table.merge(str(batch), make_df(spark, changes, TABLE_SCHEMA), "gone")
        expected |= {change[:2]: change for change in changes}
        assert set(table.read().collect()) == {
            change[:3] for change in expected.values() if not change[3]
        }

    current_rows = set(table.read().collect())
    superseded = table.superseded_folders()
    assert len(superseded) == 3
    for folder in superseded:
        shutil.rmtree(folder)
    assert set(table.read().collect()) == current_rows


def test_stale_version_does_not_restore_deleted_key_after_snapshot(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path, version=["value"], snapshot_every=1)

    def merge(version: int, is_deleted: bool) -> list[int]:
        table.merge(
            str(version),
            make_df(
                spark, [(date(2025, 1, 1), None, version, is_deleted)], TABLE_SCHEMA
            ),
            "gone",
        )
        return [
            row.value for row in KeyedTable.open(spark, str(tmp_path)).read().collect()
        ]

    assert [merge(1, False), merge(5, True), merge(3, False), merge(6, False)] == [
        [1],
        [],
        [],
        [6],
    ]


def test_uncommitted_batch_is_ignored_and_replayed_batch_is_skipped(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)

    def merge(batch: str, value: int) -> int:
        table.merge(
            batch,
            make_df(spark, [(date(2025, 1, 1), None, value, False)], TABLE_SCHEMA),
        )
        return table.read().first().value

    assert (merge("first", 1), merge("second", 2), merge("first", 3)) == (1, 2, 2)
    next(tmp_path.glob("*-second/_SUCCESS")).unlink()
    table = KeyedTable.open(spark, str(tmp_path))
    assert table.read().first().value == 1
    assert merge("second", 4) == 4
    with pytest.raises(ValueError, match="batch name"):
        merge("../elsewhere", 5)


def test_initial_batch_writes_file_per_partition_and_small_update_writes_one_file(
    spark, tmp_path
):
    df = spark.range(900, numPartitions=8).selectExpr(
        "id", "date_add('2025-01-01', int(id % 90)) AS day"
    )
    table = KeyedTable.shaped_like(df, str(tmp_path), ["id", "day"], time="day")
    for batch in ("first", "second"):
        table.merge(batch, df)
    assert [
        len(list(tmp_path.glob(f"*-{batch}/*/*.parquet")))
        for batch in ("first", "second")
    ] == [3, 1]


@pytest.mark.parametrize("kind, column", [("time", "time"), ("bucket", "site_id")])
def test_read_matching_skips_unrelated_partitions_in_coalesced_batch(
    spark, tmp_path, kind, column
):
    time_expr = "CAST(date_add('2020-01-01', int(id % 1500)) AS timestamp_ntz) AS time"
    df = spark.range(300_000).selectExpr(
        "id", time_expr, "string(id % 1500) AS site_id", "1 AS value"
    )
    table = KeyedTable.shaped_like(
        df, str(tmp_path), ["id", "time", "site_id"], **{kind: column}
    )
    table.start_with(df.filter("id < 9"))
    table.merge("all-again", df.withColumn("value", F.lit(2)))

    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    keys_df = (
        session.range(7, 8)
        .selectExpr(time_expr, "string(id) AS site_id")
        .select(column)
    )
    matched_df = KeyedTable.open(session, str(tmp_path)).read_matching(keys_df)
    assert sorted((row.id, row.value) for row in matched_df.collect()) == [
        (key, 2) for key in range(7, 300_000, 1500)
    ]
    leaves = matched_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    )
    assert (
        200
        <= max(scan.metrics().apply("numOutputRows").value() for scan in scans)
        < 0.04 * 300_000
    )


def test_find_returns_none_without_committed_batch(spark, tmp_path):
    assert KeyedTable.find(spark, str(tmp_path)) is None
    make_keyed_table(spark, tmp_path).merge(
        "first", make_df(spark, [(date(2025, 1, 1), None, 1, False)], TABLE_SCHEMA)
    )
    assert KeyedTable.find(spark, str(tmp_path)).read().first().value == 1
    next(tmp_path.glob("*-first/_SUCCESS")).unlink()
    assert KeyedTable.find(spark, str(tmp_path)) is None


def test_site_lookup_scans_small_fraction_of_bucketed_table(spark, tmp_path):
    df = spark.range(3_000_000).selectExpr("string(id DIV 100) AS site_id", "id")
    KeyedTable.shaped_like(
        df, str(tmp_path), ["site_id", "id"], bucket="site_id", buckets=12
    ).start_with(df)
    assert len(list(tmp_path.glob("*/part=*"))) == 12

    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    table = KeyedTable(
        session, str(tmp_path), df.schema, ["site_id", "id"], bucket="site_id"
    )
    matched_df = table.read_matching(
        session.range(0, 30_000, 300).selectExpr("string(id) AS site_id")
    )
    assert len(matched_df.collect()) == 10_000
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 0.04 * 3_000_000
    assert (
        table.read_matching(
            session.range(2000).selectExpr("nullif(string(id), '0') AS site_id")
        ).count()
        == 199_900
    )


@pytest.mark.parametrize("words", [1, 64, 2**20])
def test_bloom_filter_has_no_false_negatives_and_preserves_all_rows(spark, words):
    df = spark.range(2000).selectExpr(
        "id", "nullif(string(id % 500), '0') AS name", "if(id < 500, -0D, 0D) AS depth"
    )
    bloom = KeyBloomFilter(df.filter("id < 20").select("name", "depth"), words)
    candidate_ids, other_ids = (
        [row.id for row in fn(df).collect()] for fn in (bloom.candidates, bloom.others)
    )
    assert set(candidate_ids) >= {row_id for row_id in range(2000) if row_id % 500 < 20}
    assert sorted(candidate_ids + other_ids) == list(range(2000))


def test_key_lookup_avoids_shuffling_unmatched_rows(spark, tmp_path):
    df = spark.range(30_000).selectExpr(
        "id", "date_add('2025-01-01', int(id % 90)) AS day", "1 AS value"
    )
    table = KeyedTable.shaped_like(df, str(tmp_path), ["id", "day"], time="day")
    table.start_with(df)
    table.merge("half", df.filter("id % 2 = 0").withColumn("value", F.lit(2)))

    def read(session):
        keys_df = session.range(0, 30_000, 301).selectExpr(
            "int(id)", "date_add('2025-01-01', int(id % 90)) AS day"
        )
        return KeyedTable.open(session, str(tmp_path)).read_matching(keys_df)

    assert sorted(read(spark).select("id", "value").collect()) == [
        (key, 2 - key % 2) for key in range(0, 30_000, 301)
    ]
    assert count_shuffled_rows(spark, read) < 3000


@pytest.mark.parametrize(
    "in_shares, n_rows", [(True, [1, 2, 1, 2]), (False, [1, 1, 1, 1])]
)
def test_accumulate_preserves_totals_and_initial_storage_mode_across_snapshots(
    spark, tmp_path, in_shares, n_rows
):
    def sum_by_key(df):
        return df.groupBy("day", "depth").agg(F.sum("value").cast("int").alias("value"))

    increment_df = make_df(
        spark, [(date(2025, 1, 1), None, 3, False)], TABLE_SCHEMA
    ).drop("gone")
    for batch, expected_count in enumerate(n_rows):
        table = make_keyed_table(
            spark,
            tmp_path,
            in_shares=in_shares if batch == 0 else not in_shares,
            snapshot_every=2,
        )
        for _ in range(2):
            table.accumulate(str(batch), increment_df, sum_by_key)
        assert table.read().agg(F.count("*"), F.sum("value")).first() == (
            expected_count,
            3 * (batch + 1),
        )
