"""Tests for readers, writers, archives and the shared folder."""

from __future__ import annotations

import gzip
from datetime import UTC, date, datetime
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tarncast.session import TUNING_CONFIG, configure_session
from tarncast.sources import archives, files, schemas, workspace
from tarncast.sources.csv_files import read_csv, write_csv
from tarncast.sources.inputs import Inputs
from tests.comparing import assert_same_rows
from tests.stored import fingerprint
from tests.tables import make_df, to_arrow

TEXTS = st.text(" \t\r\n,\"'\\#aNAé\U0001f30a", min_size=1).filter(
    lambda text: text != "NA"
)
NUMBERS = st.none() | st.floats(allow_nan=False, allow_infinity=False)


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.datetimes(), TEXTS, NUMBERS, TEXTS, NUMBERS),
        min_size=30,
        max_size=60,
    )
)
def test_csv_round_trip_is_exact(spark, rows):
    path = workspace.new_temp_path(spark, "round-trip")
    write_csv(
        make_df(spark, rows, schemas.OBSERVATIONS).coalesce(1), path, compression="gzip"
    )
    assert read_csv(spark, schemas.OBSERVATIONS, path).toArrow() == to_arrow(
        rows, schemas.OBSERVATIONS
    )


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    header = "variable,extra,observation,site_id,depth_m,datetime"
    text = f'{header}\r\nv,x,NA,"a, b",,2025-09-07T00:30:00Z\r\nv,,1,c,2,2025-03-04\r\n'
    (tmp_path / "readings.csv.gz").write_bytes(gzip.compress(text.encode()))
    expected = [
        (datetime(2025, 9, 7, 0, 30), "a, b", None, "v", None),
        (datetime(2025, 3, 4), "c", 2.0, "v", 1.0),
    ]
    actual_df = Inputs(spark, observations=f"{tmp_path}/readings.csv.gz").observations
    assert_same_rows(actual_df, to_arrow(expected, schemas.OBSERVATIONS))


# These rows are intentionally malformed.
@pytest.mark.parametrize(
    "row",
    [
        "04/03/2025,a,1,v,1",
        "2025,a,1,v,1",
        "2025-02-30,a,1,v,1",
        "2025-03-04,a,1d,v,1",
        "2025-03-04,a,1,v,1,2",
        "2025-03-04,a,1,v",
        '2025-03-04,"two\nlines",1,v,1',
    ],
)
def test_malformed_csv_row_raises_despite_column_pruning(spark, tmp_path, row):
    (tmp_path / "bad.csv").write_text(
        f"{','.join(schemas.OBSERVATIONS.names)}\n2025-03-04,a,NaN,v,1\n{row}\n"
    )
    with pytest.raises(PySparkException, match="damaged row in .*bad.csv"):
        read_csv(spark, schemas.OBSERVATIONS, f"{tmp_path}/bad.csv").select(
            "site_id"
        ).collect()


def test_uncompressed_csv_is_splittable_unless_multi_line(spark, tmp_path):
    header = ",".join(schemas.OBSERVATIONS.names)
    path = tmp_path / "readings.csv"
    path.write_text(
        header
        + '\n2025-03-04T00:00:00Z,"a site, with a long name",1.5,secchi_m,2' * 200_000
    )
    df = read_csv(spark, schemas.OBSERVATIONS, str(path))
    assert df.selectExpr("count(*)").first() == (200_000,)
    assert df.selectExpr("spark_partition_id()").distinct().count() > 2
    path.write_text(header + '\n2025-03-04,"two\nlines",1,v,1')
    assert (
        read_csv(spark, schemas.OBSERVATIONS, str(path), multi_line=True)
        .first()
        .site_id
        == "two\nlines"
    )


def test_timezone_aware_timestamps_are_read_as_utc(spark, tmp_path):
    row = {
        "datetime": datetime(2025, 3, 4, tzinfo=UTC),
        "site_id": "a",
        "variable": "v",
        "prediction": 1.0,
    }
    pq.write_table(pa.Table.from_pylist([row]), tmp_path / "zoned.parquet")
    (tmp_path / "zoned.csv").write_text(
        "datetime,site_id,variable,prediction\n2025-03-04T02:00:00+02:00,a,v,1\n"
    )
    parquet_path = f"{tmp_path}/zoned.parquet"
    for source in (
        parquet_path,
        spark.read.parquet(parquet_path),
        f"{tmp_path}/zoned.csv",
    ):
        assert Inputs(
            spark, driver_history=source
        ).weather_history.first().datetime == datetime(2025, 3, 4)


def test_inputs_raise_on_unknown_table_or_missing_path(spark):
    with pytest.raises(ValueError, match="unknown input tables"):
        Inputs(spark, weather="somewhere")
    with pytest.raises(ValueError, match="no path for sites"):
        Inputs(spark).read("sites")


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        files.write_table(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_checkpoints_are_written_to_shared_folder(spark):
    shared_folder = spark.conf.get(workspace.SHARED_FOLDER_CONFIG_KEY)
    existing_checkpoints = set(files.Folder(spark, shared_folder).find("*/rdd-*"))
    df = workspace.materialise(spark.range(3))
    assert (
        set(files.Folder(spark, shared_folder).find("*/rdd-*")) - existing_checkpoints
    )
    assert df.count() == 3
    assert workspace.new_temp_path(spark, "trial").startswith(shared_folder)


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_configure_session_preserves_user_settings(spark):
    session = spark.newSession()
    config_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    session.conf.set(config_key, "1g")
    configure_session(session)
    assert {name: session.conf.get(name) for name in TUNING_CONFIG} == TUNING_CONFIG | {
        config_key: "1g"
    }
